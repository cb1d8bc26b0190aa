"""Secrets in whole texts: fixed patterns, and tokens that pass a battery of randomness tests.

Three patterns find credentials that announce themselves. All other long tokens are read in
the smallest encoding that has all their characters (hexadecimal, base32, letters of one case
with digits, base64) and tested against "each symbol is drawn at random": a chi-squared test
of even symbol use, a runs test around the middle of the alphabet, a test of the correlation
between neighbouring symbols, and tests of the share of upper-case letters, lower-case letters
or digits. Keys and passwords pass; identifiers, paths and words fail.

Short tokens give weak tests, and a corpus holds very many tokens, so single p-values mean
little. Tokens are therefore rejected as not random under false-discovery control (Benjamini
and Hochberg), separately for each encoding and length band. What is not rejected is a secret.

Everything is expressed in DataFrame functions; only one threshold per band reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Pattern:
    """``group`` of a match must have ``least`` characters, or the match is dropped."""

    kind: str
    regex: str
    group: int
    least: int


#: In the order in which spans with the same start are listed.
PATTERNS = (
    Pattern(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Pattern("access", r"AKIA[A-Z0-9]+", 0, 20),
    Pattern("hex", r"[0-9a-f]{24,}", 0, 24),
)
RANDOM = "random"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
#: Name, what a token must look like, the alphabet in value order, and the places in it whose
#: share is tested. Every token fits the last one. Capitals without a digit are no base32: words
#: stand out more against the larger alphabet.
ENCODINGS = (
    ("hex", r"^(?:[0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef", ((1, 10),)),
    ("base32", r"^(?=.*[2-7])[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", ((1, 26),)),
    ("lower", r"^[a-z0-9]+$", "abcdefghijklmnopqrstuvwxyz0123456789", ((1, 26),)),
    ("upper", r"^[A-Z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", ((1, 26),)),
    (
        "base64",
        r"^[A-Za-z0-9+/_-]+$",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
        ((1, 26), (27, 52)),
    ),
)
#: Lower ends of the length bands beyond the first.
LENGTH_BANDS = (32, 64)
#: Steps per factor of ten in which p-values are counted, and the smallest one told apart.
STEPS, SMALLEST = 20, 1e-20
REDACTED = "[secret]"
#: Matches of one text that are gathered together.
MATCH_BLOCK = 256


def _matches(text: Column, regex: str, group: int) -> Column:
    """``array<struct<start, end, value>>`` of all matches; code points, end exclusive.

    The texts between the matches give the positions. An array that grows match by match is
    copied each time, so matches are gathered in blocks.
    """
    gaps = F.transform(F.split(text, regex, -1), lambda x: F.length(x))
    found = F.regexp_extract_all(text, F.lit(regex), F.lit(0))
    values = found if group == 0 else F.regexp_extract_all(text, F.lit(regex), F.lit(group))
    steps = F.zip_with(
        F.slice(gaps, F.lit(1), F.size(found)),
        F.zip_with(found, values, lambda f, v: F.struct(F.length(f).alias("length"), v.alias("value"))),
        lambda gap, m: F.struct(gap.alias("gap"), m["length"].alias("length"), m["value"].alias("value")),
    )
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(state: Column, step: Column) -> Column:
        first = state["at"] + step["gap"]
        last = first + step["length"]
        span = F.struct(first.alias("start"), last.alias("end"), step["value"].alias("value"))
        return F.struct(last.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def placed(blocks: Column, lengths: Column) -> Column:
        """The matches of all blocks, each block counted on from the end of those before it."""
        before = F.transform(lengths, lambda _, k: F.aggregate(F.slice(lengths, F.lit(1), k), F.lit(0), lambda x, y: x + y))
        return F.flatten(
            F.zip_with(
                blocks,
                before,
                lambda block, at: F.aggregate(block, F.struct(at.alias("at"), none.alias("spans")), add, lambda s: s["spans"]),
            )
        )

    def length(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda total, step: total + step["gap"] + step["length"])

    spans = _let(
        _let(steps, _in_blocks),
        lambda blocks: _let(F.transform(blocks, length), lambda lengths: placed(blocks, lengths)),
    )
    return F.when(F.regexp_like(text, F.lit(regex)), spans).otherwise(none)


def _in_blocks(values: Column) -> Column:
    """A non-empty array as an array of arrays."""
    firsts = F.sequence(F.lit(1), F.size(values), F.lit(MATCH_BLOCK))
    return F.transform(firsts, lambda i: F.slice(values, i, F.lit(MATCH_BLOCK)))


def _without_spans(text: Column, blocks: Column) -> Column:
    """``text`` with a placeholder for each run of overlapping spans.

    Each block of spans is replaced in its own stretch of the text.
    """
    ends = F.transform(blocks, lambda block: F.array_max(F.transform(block, lambda s: s["end"])))

    def replaced(block: Column, at: Column, stretch: Column) -> Column:
        def replace(state: Column, span: Column) -> Column:
            gap = F.substring(stretch, state["at"] - at + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
            joins = (state["at"] > 0) & (span["start"] < state["at"])
            mark = F.when((span["end"] > state["at"]) & ~joins, F.lit(REDACTED)).otherwise(F.lit(""))
            return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], gap, mark).alias("out"))

        return F.aggregate(block, F.struct(at.alias("at"), F.lit("").alias("out")), replace, lambda s: s["out"])

    def pieces(ends: Column) -> Column:
        before = F.transform(ends, lambda _, k: F.coalesce(F.array_max(F.slice(ends, F.lit(1), k)), F.lit(0)))
        parts = F.zip_with(
            blocks,
            F.zip_with(before, ends, lambda a, b: F.struct(a.alias("at"), b.alias("end"))),
            lambda block, place: _let(
                F.substring(text, place["at"] + 1, F.greatest(place["end"] - place["at"], F.lit(0))),
                lambda stretch: replaced(block, place["at"], stretch),
            ),
        )
        return F.concat(F.array_join(parts, ""), F.substring(text, F.array_max(ends) + 1, F.length(text)))

    return _let(ends, pieces)


def _spans_of(text: Column, pattern: Pattern, order: int) -> Column:
    kept = F.filter(_matches(text, pattern.regex, pattern.group), lambda m: F.length(m["value"]) >= pattern.least)
    return F.transform(kept, lambda m: _span(m, order))


def _meets(spans: Column, token: Column) -> Column:
    """Whether ``token`` overlaps one of ``spans``, which are in order and disjoint; found by halving."""

    def halve(state: Column, _: Column) -> Column:
        middle = F.shiftright(state["low"] + state["high"], 1)
        upper = F.struct((middle + 1).alias("low"), state["high"].alias("high"))
        lower = F.struct(state["low"].alias("low"), middle.alias("high"))
        return F.when(state["low"] >= state["high"], state).when(
            F.get(spans, middle)["end"] <= token["start"], upper
        ).otherwise(lower)

    whole = F.struct(F.lit(0).alias("low"), F.size(spans).alias("high"))
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(spans) + 1)).cast("int"))
    first = F.aggregate(steps, whole, halve, lambda state: state["low"])
    return F.coalesce(F.get(spans, first)["start"] < token["end"], F.lit(False))


def _span(found: Column, order: int) -> Column:
    return F.struct(found["start"].alias("start"), F.lit(order).alias("kind_order"), found["end"].alias("end"))


def _two_sided(z: Column) -> Column:
    """Two-sided normal p-value, by the rational approximation of the error function
    numbered 7.1.26 in Abramowitz and Stegun."""
    x = F.abs(z) / F.sqrt(F.lit(2.0))
    t = 1 / (1 + 0.3275911 * x)
    series = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    return series * F.exp(-x * x)


def _codes(value: Column, alphabet: str) -> Column:
    """The place of each character in ``alphabet``, from 1."""
    return F.transform(F.regexp_extract_all(value, F.lit("."), F.lit(0)), lambda c: F.instr(F.lit(alphabet), c))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is named."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _uneven(codes: Column, symbols: int) -> Column:
    """Chi-squared statistic of even symbol use, standardised with its exact variance."""
    n = F.size(codes).cast("double")
    squares = F.transform(
        F.sequence(F.lit(1), F.lit(symbols)),
        lambda s: F.pow(F.size(F.filter(codes, lambda c: c == s)).cast("double"), F.lit(2.0)),
    )
    chi = _total(squares) * symbols / n - n
    return F.greatest((chi - (symbols - 1)) / F.sqrt(2.0 * (symbols - 1) * (n - 1) / n), F.lit(0.0))


def _few_or_many_runs(codes: Column, pairs: Column, symbols: int) -> Column:
    """Runs of symbols in the upper or lower half of the alphabet, standardised."""
    half = symbols // 2
    n = F.size(codes).cast("double")
    runs = F.size(F.filter(pairs, lambda p: (p["a"] > half) != (p["b"] > half))) + 1.0

    def standardised(high: Column) -> Column:
        expected = 2 * high * (n - high) / n
        spread = expected * (expected - 1) / (n - 1)
        return F.when(spread > 0, (runs - expected - 1) / F.sqrt(spread)).otherwise(F.lit(10.0))

    return _let(F.size(F.filter(codes, lambda c: c > half)).cast("double"), standardised)


def _serial(pairs: Column, symbols: int) -> Column:
    """Correlation of neighbouring symbols, standardised."""
    middle, variance = (symbols + 1) / 2, (symbols**2 - 1) / 12
    products = F.transform(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle) / variance)
    return _total(products) / F.sqrt(F.size(pairs).cast("double"))


def _share(codes: Column, symbols: int, first: int, last: int) -> Column:
    """Root of the likelihood ratio for the number of symbols from ``first`` to ``last``."""
    n, expected = F.size(codes).cast("double"), (last - first + 1) / symbols

    def part(count: Column, share: float) -> Column:
        return F.when(count > 0, count * F.log(count / (n * share))).otherwise(0.0)

    return _let(
        F.size(F.filter(codes, lambda c: c.between(first, last))).cast("double"),
        lambda held: F.sqrt(F.greatest(2 * (part(held, expected) + part(n - held, 1 - expected)), F.lit(0.0))),
    )


def _p_random(value: Column, alphabet: str, shares: tuple[tuple[int, int], ...]) -> Column:
    """p-value of "every symbol is drawn at random", Bonferroni-combined over all tests."""
    symbols = len(alphabet)

    def paired(codes: Column) -> Column:
        rest = F.size(codes) - 1
        return F.zip_with(
            F.slice(codes, F.lit(1), rest),
            F.slice(codes, F.lit(2), rest),
            lambda a, b: F.struct(a.alias("a"), b.alias("b")),
        )

    def tests(codes: Column) -> Column:
        return _let(
            paired(codes),
            lambda pairs: F.array(
                _uneven(codes, symbols),
                _few_or_many_runs(codes, pairs, symbols),
                _serial(pairs, symbols),
                *[_share(codes, symbols, *places) for places in shares],
            ),
        )

    smallest = F.array_min(F.transform(_let(_codes(value, alphabet), tests), _two_sided))
    return F.least(F.lit(1.0), (3 + len(shares)) * smallest)


def _tested_tokens(text: Column) -> Column:
    """All long tokens as ``array<struct<start, end, band, level>>``.

    ``level`` counts up as the p-value falls.
    """

    def band(length: Column) -> Column:
        return sum((F.when(length >= b, 1).otherwise(0) for b in LENGTH_BANDS), F.lit(0)).cast("string")

    def test(value: Column) -> Column:
        tested = F.lit(None).cast("struct<band:string,p:double>")
        for name, whole, alphabet, shares in reversed(ENCODINGS):
            plain = F.lower(value) if name == "hex" else F.translate(value, "-_", "+/")
            result = F.struct(
                F.concat(F.lit(name + "-"), band(F.length(value))).alias("band"), _p_random(plain, alphabet, shares).alias("p")
            )
            tested = F.when(F.regexp_like(value, F.lit(whole)), result).otherwise(tested)
        return tested

    tokens = F.transform(
        _matches(text, TOKEN, 0),
        lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), test(m["value"]).alias("tested")),
    )
    return F.transform(
        F.filter(tokens, lambda t: t["tested"].isNotNull()),
        lambda t: F.struct(
            t["start"].alias("start"),
            t["end"].alias("end"),
            t["tested"]["band"].alias("band"),
            F.floor(-STEPS * F.log10(F.greatest(t["tested"]["p"], F.lit(SMALLEST)))).cast("int").alias("level"),
        ),
    )


def rejection_levels(documents: DataFrame, text_col: str = "text", false_discoveries: float = 0.05) -> dict[str, int]:
    """For each band, the level from which tokens are rejected as not random.

    p-values are counted in steps, so a band is one small histogram whatever the corpus
    size. A band in which no token is rejected is left out.
    """
    levels = (
        documents.select(F.explode(_tested_tokens(F.coalesce(F.col(text_col), F.lit("")))).alias("t"))
        .groupBy("t.band", "t.level")
        .count()
    )
    down = Window.partitionBy("band").orderBy(F.desc("level"))
    everything = Window.partitionBy("band")
    # All tokens of a level have a p-value of at most its upper end.
    rejected = levels.select(
        "band",
        "level",
        F.pow(F.lit(10.0), -F.col("level") / STEPS).alias("p"),
        F.sum("count").over(down).alias("position"),
        F.sum("count").over(everything).alias("tokens"),
    ).where(F.col("p") <= false_discoveries * F.col("position") / F.col("tokens"))
    return {r["band"]: r["level"] for r in rejected.groupBy("band").agg(F.min("level").alias("level")).collect()}


def _with_spans(documents: DataFrame, text: Column, false_discoveries: float, text_col: str) -> DataFrame:
    """``documents`` as ``row``, with its ``text``, ``base`` and ``spans``."""
    levels = rejection_levels(documents, text_col, false_discoveries)

    def accepted(token: Column) -> Column:
        kept = F.lit(True)
        for band, level in sorted(levels.items()):
            kept = kept & ~((token["band"] == band) & (token["level"] >= level))
        return kept

    base = F.concat(*[_spans_of(F.col("text"), p, order) for order, p in enumerate(PATTERNS)])
    found = documents.select(F.struct("*").alias("row"), text.alias("text")).select(
        "row", "text", F.array_sort(base).alias("base"), _tested_tokens(F.col("text")).alias("tokens")
    )
    # Matches of one pattern are disjoint, those of different patterns may overlap.
    by_pattern = F.transform(
        F.sequence(F.lit(0), F.lit(len(PATTERNS) - 1)), lambda k: F.filter("base", lambda s: s["kind_order"] == k)
    )
    added = _let(
        by_pattern,
        lambda patterns: F.filter("tokens", lambda t: accepted(t) & ~F.exists(patterns, lambda spans: _meets(spans, t))),
    )
    added = F.transform(added, lambda t: _span(t, len(PATTERNS)))
    return found.select("row", "text", "base", F.array_sort(F.concat("base", added)).alias("spans"))


def _count(spans: str, order: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind_order"] == order)).cast("long")


def _written(spans: str) -> Column:
    kinds = F.array(*[F.lit(k) for k in (*[p.kind for p in PATTERNS], RANDOM)])
    return F.array_join(
        F.transform(
            spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind_order"]), s["start"].cast("string"), s["end"].cast("string"))
        ),
        ",",
    )


def scan_secrets(
    documents: DataFrame, false_discoveries: float = 0.05, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The secrets of every whole text, one row per input row.

    Returns the id, the number of spans of each pattern (``n_assign``, ``n_access``,
    ``n_hex``), ``base_sha256`` of the written pattern spans, and ``spans``: all of them as
    ``kind:start:end`` in order of start, comma-joined, with code point positions and the
    end exclusive. Tokens found by the randomness tests have the kind ``random`` and are
    left out where they overlap a pattern span.

    A null text counts as empty: no spans. Repeated rows and null ids are kept as they are.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = _with_spans(documents.select(id_col, text_col), text, false_discoveries, text_col)
    counts = [_count("base", order).alias(f"n_{p.kind}") for order, p in enumerate(PATTERNS)]
    return found.select(
        F.col("row")[id_col].alias(id_col),
        *counts,
        F.sha2(_written("base"), 256).alias("base_sha256"),
        _written("spans").alias("spans"),
    )


def redact_secrets(
    documents: DataFrame, false_discoveries: float = 0.05, text_col: str = "text", length_col: str | None = "n_chars"
) -> DataFrame:
    """``documents`` with every secret replaced by ``[secret]``; no row is dropped.

    Texts without secrets, null ones included, stay as they are. ``length_col``, if given,
    is set to the new length of the changed texts.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = _with_spans(documents, text, false_discoveries, text_col)
    cleaned = _let(_in_blocks(F.col("spans")), lambda blocks: _without_spans(F.col("text"), blocks))
    changed = F.size("spans") > 0
    result = found.select("row", F.when(changed, cleaned).alias("cleaned"))
    columns = []
    for name in documents.columns:
        value = F.col("row")[name]
        if name == text_col:
            value = F.coalesce("cleaned", value)
        elif name == length_col:
            value = F.coalesce(F.length("cleaned").cast(documents.schema[name].dataType), value)
        columns.append(value.alias(name))
    return result.select(*columns)
