"""Finds personal data: known formats first, then identifiers in the same kind of context.

E-mail addresses, IP addresses, card numbers and phone numbers have formats to
match. They also seed a search for identifiers of unknown format. The words
around each seed, and around everything else that holds digits, form lexical
patterns. Patterns and tokens make a graph that is scored in rounds: a pattern
is as reliable as the share of seeds and found identifiers among the tokens
that are known to be one thing or the other, and a token is as credible as the
reliable patterns around it. Dates, times, amounts and short numbers are known
to be no identifiers. Tokens that reach a high score are identifiers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.sources.store import write_table

KINDS = ("email", "ip", "card", "phone")
DISCOVERED = "id"
# A pattern counts from so many distinct credible tokens, and from this share of them among its known tokens.
PATTERN_SUPPORT = 3
PATTERN_SCORE = 0.8
TOKEN_SCORE = 0.9
ROUNDS = 3
# Longer runs of digits are data, not identifiers.
MOST_DIGITS = 30
# Characters on either side in which the context words are looked for.
CONTEXT = 60

_MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_SPACE = re.compile(r"\s")
_MORE_DIGITS = re.compile(r" [0-9][0-9-]*(?=\s|[.,;:!?)]|$)")
# Numbers that are no identifiers: short and grouped ones, amounts, shares, dates, times and ordinals.
_ORDINARY = re.compile(
    r"[-+~]?[$€£]?(?:[0-9]{1,4}|[0-9]{1,3}(?:[,.][0-9]{3})+)(?:[.,][0-9]+)?(?:[%€$£°]|st|nd|rd|th|s)?"
    r"|[0-9]{1,4}([./-])[0-9]{1,2}\1[0-9]{1,4}|[0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?"
)
_EDGES = "\"'.,;:!?()[]{}<>|"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses, found from their @ signs."""
    free, at = 0, text.find("@")
    while at >= 0:
        host = _MAIL_HOST.match(text, at)
        start = at
        while host and start > free and text[start - 1] in _MAIL_NAME:
            start -= 1
        if start < at:
            free = host.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    double = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (double + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def known_formats(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all personal data of a known format, by kind, then place."""
    found = [("email", *span) for span in emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in m[0].split(".")):
                found.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and luhn(d):
                found.append(("card", *m.span()))
        for m in _PHONE.finditer(text):
            if 8 <= len(_digits(m[0])) <= 15:
                found.append(("phone", *m.span()))
    return found


def _other_tokens(text: str, known: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, bool | None]]:
    """Spans with digits that overlap no known format, and False for those known to be no identifier.

    Groups of digits with one space between them belong together.
    """
    taken = iter(sorted((start, end) for _, start, end in known))
    start, end = next(taken, (len(text), len(text)))
    digit = _DIGIT.search(text)
    while digit:
        first = digit.start()
        while first and not text[first - 1].isspace():
            first -= 1
        space = _SPACE.search(text, digit.end())
        last = space.start() if space else len(text)
        while end <= first and start < len(text):
            start, end = next(taken, (len(text), len(text)))
        while last <= start and (more := _MORE_DIGITS.match(text, last)) and more.end() <= start:
            last = more.end()
        token = text[first:last]
        core = token.strip(_EDGES)
        if start >= last and core:
            begin = first + token.index(core)
            ordinary = _ORDINARY.fullmatch(core) or len(_digits(core)) > MOST_DIGITS
            yield begin, begin + len(core), False if ordinary else None
        digit = _DIGIT.search(text, last)


def _nearest(context: str, cut: bool) -> str:
    """``context`` without its first word if that may have been cut in two."""
    return context[space.start() :] if cut and (space := _SPACE.search(context)) else "" if cut else context


def _patterns(text: str, start: int, end: int) -> list[str]:
    """The two words before a span, and the words on either side of it, in lower case."""
    before = _nearest(text[max(0, start - CONTEXT) : start], start > CONTEXT).lower().split()[-2:]
    after = _nearest(text[end : end + CONTEXT][::-1], end + CONTEXT < len(text))[::-1].lower().split()[:1]
    found = [f"{before[0]} {before[1]} _"] if len(before) == 2 else []
    return found + [f"{before[-1]} _ {after[0]}"] if before and after else found


_ROW = "{id}, base array<string>, tokens array<struct<start: int, end: int, token: long, seed: boolean, patterns: array<string>>>"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("token", pa.int64()), ("seed", pa.bool_()), ("patterns", pa.list_(pa.string()))])
    for batch in batches:
        base, tokens = [], []
        for value in batch.column(1):
            text = value.as_py() or ""
            known = known_formats(text)
            base.append([f"{k}:{a}:{b}" for k, a, b in known])
            spans = [(a, b, True) for _, a, b in known] + list(_other_tokens(text, known))
            tokens.append([(a, b, xxhash.xxh64_intdigest(text[a:b].lower().encode()) - (1 << 63), seed, _patterns(text, a, b)) for a, b, seed in spans])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, pa.list_(pa.string())), pa.array(tokens, pa.list_(kind))], ["doc_id", "base", "tokens"])


def score_tokens(links: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Tokens that reliable patterns vouch for: ``token`` and ``pattern``.

    ``links`` has a row for each distinct ``pattern`` around a ``token``, and
    ``seed``: true for a known format, false for what is known to be no
    identifier, and null for the tokens in question. These speak neither for nor
    against a pattern until a round finds them credible. Each round takes every
    pattern's share of credible tokens, then the chance that at least one of a
    token's reliable patterns is right.
    """
    scored = links.withColumn("score", F.coalesce(F.col("seed").cast("double"), F.lit(0.0)))
    credible = F.count_if(F.col("score") >= TOKEN_SCORE)
    for _ in range(rounds):
        patterns = (
            scored.groupBy("pattern")
            # Half a doubt, so that few tokens prove less than many.
            .agg((credible / (credible + F.count_if(~F.col("seed")) + 0.5)).alias("trust"), credible.alias("support"))
            .filter((F.col("trust") >= PATTERN_SCORE) & (F.col("support") >= PATTERN_SUPPORT))
        )
        vouched = links.join(patterns.select("pattern", "trust"), "pattern")
        credit = vouched.groupBy("token").agg((1 - F.exp(F.sum(F.log(1.000001 - F.col("trust"))))).alias("credit"))
        scored = write_table(
            links.join(credit, "token", "left").select(
                *links.columns, F.coalesce(F.col("seed").cast("double"), "credit", F.lit(0.0)).alias("score")
            ),
            "pattern-scores",
        )
    found = scored.filter(F.col("seed").isNull() & (F.col("score") >= TOKEN_SCORE))
    return found.join(patterns.select("pattern"), "pattern", "left_semi").select("token", "pattern")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``found`` of each whole text.

    ``base`` lists data of known formats as ``kind:start:end`` in code points,
    by kind, then place; ``found`` lists further identifiers likewise, with
    the kind ``id``. Null texts count as empty. Repeated documents each get
    their own row, and repeated texts strengthen no pattern.
    """
    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    scanned = rows.mapInArrow(_scan, _ROW.format(id=f"doc_id {kind}")).withColumn("place", F.monotonically_increasing_id())
    scanned = write_table(scanned, "personal-data")  # places hold from here on
    tokens = scanned.select("place", F.explode("tokens").alias("t")).select("place", "t.*")
    by_pattern = tokens.select("place", "start", "end", "token", "seed", F.explode("patterns").alias("pattern"))
    links = write_table(by_pattern.groupBy("pattern", "token").agg(F.max("seed").alias("seed")), "pattern-links")
    spans = (
        by_pattern.filter(F.col("seed").isNull())
        .join(score_tokens(links), ["token", "pattern"], "left_semi")
        .groupBy("place")
        .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    )
    named = F.transform("spans", lambda s: F.concat_ws(":", F.lit(DISCOVERED), s["start"], s["end"]))
    return scanned.join(spans, "place", "left").select("doc_id", "base", F.coalesce(named, F.array().cast("array<string>")).alias("found"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, with the number of each known kind."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("base", lambda s: s.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS],
        F.sha2(F.array_join("base", ","), 256).alias("base_sha256"),
        F.array_join(F.concat("base", "found"), ",").alias("spans"),
    )
