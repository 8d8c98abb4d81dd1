"""Find credentials in text: fixed formats plus a randomness test battery.

Fixed patterns catch keys that follow a known shape. Other secrets are only
recognisable by being random, so every long token is tested against ordinary
writing: is its alphabet used too evenly (chi-squared), do upper case, lower
case and digits alternate too often (runs), and is it free of the order of
counters and alphabets (serial correlation)? The tokens of a text are tested
together under false-discovery control that is stricter for short tokens.

Everything is a column expression over one row: one pass, no shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import let

# Fixed formats: name, pattern, group whose length counts, least length.
ASSIGNMENT = (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
FORMATS = [("assign", ASSIGNMENT, 2, 6), ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]{24,}", 0, 24)]
# Texts without these cannot hold a match; the test is cheaper than the scan.
HINTS = {"assign": r"(?i:passw|secret|token|api_?key)", "access": "AKIA"}

TOKEN = r"[A-Za-z0-9+/_-]{20,}={0,2}"

# Ordinary writing: chance that two letters of a text are equal, chance that three are, and
# chance that a letter's class (upper case, lower case, digit, other) differs from its neighbour's.
TEXT_PAIR, TEXT_TRIPLE, TEXT_SWITCH = 0.066, 0.0060, 0.06


def spans_of(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans (start, kind, end) of the leftmost, non-overlapping matches, in code points.

    The pieces between matches and the matches themselves add up to the
    positions. Matches whose ``group`` is shorter than ``least`` are dropped
    after the search, so they still use up their part of the text.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = matches if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                         F.transform(matches, F.length).alias("width"),
                         F.transform(measured, F.length).alias("size"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,size:int>>").alias("found"))
    walked = F.aggregate(
        F.filter(parts, lambda p: p["width"].isNotNull()), start,
        lambda acc, p: F.struct(
            (acc["at"] + p["gap"] + p["width"]).alias("at"),
            F.concat(acc["found"], F.array(F.struct(
                (acc["at"] + p["gap"]).alias("start"), (acc["at"] + p["gap"] + p["width"]).alias("end"),
                p["size"].alias("size")))).alias("found")),
        lambda acc: acc["found"])
    return F.transform(F.filter(walked, lambda s: s["size"] >= least),
                       lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:int,kind:string,end:int>>")


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution, by its logistic approximation."""
    x = F.greatest(F.lit(-12.0), F.least(F.lit(12.0), z))
    return 1 / (1 + F.exp(x * x * x * 0.07056 + x * 1.5976))


def against_text(token: Column) -> Column:
    """p-value of a token under the hypothesis that it is ordinary writing.

    The encoding sets the alphabet: 16 symbols for hexadecimal, 36 for one
    letter case with digits, else 64. Chi-squared uniformity is compared with
    the value that writing gives in this alphabet, the number of class changes
    with that of writing; both z-scores are combined. A strong serial
    correlation means a counter or an alphabet: p is then 1.
    """
    codes = F.transform(F.split(F.regexp_replace(token, "=+$", ""), ""), lambda c: F.ascii(c).cast("double"))

    def tests(x: Column) -> Column:
        n = F.size(x).cast("double")
        symbols = F.when(token.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), 16.0).when(
            token.rlike("^(?:[0-9a-z]+|[0-9A-Z]+)$"), 36.0).otherwise(64.0)
        equal = F.aggregate(F.array_distinct(x), F.lit(0.0), lambda total, c: total + F.pow(
            F.size(F.filter(x, lambda y: y == c)).cast("double"), F.lit(2.0)))

        # Names such as getUserName and src/main/app are writing: a capital that starts a word and a mark
        # between words change no class.
        as_words = F.regexp_replace(F.regexp_replace(token, "[A-Z](?=[a-z])", "a"), "[/+_-]", "")
        switches = F.greatest(F.lit(0), F.regexp_count(as_words, F.lit("[a-z]+|[A-Z]+|[0-9]+")) - 1).cast("double")
        total = F.aggregate(x, F.lit(0.0), lambda t, c: t + c)

        def serial_score(mean: Column) -> Column:
            spread = F.aggregate(x, F.lit(0.0), lambda t, c: t + (c - mean) * (c - mean))
            lagged = F.aggregate(F.transform(x, lambda c, i: F.coalesce((c - mean) * (F.get(x, i + 1) - mean), F.lit(0.0))),
                                 F.lit(0.0), lambda t, c: t + c)
            return F.when(spread > 0, lagged / spread * F.sqrt(n)).otherwise(F.lit(99.0))

        chi = equal * symbols / n - n
        expected = (n - 1) * TEXT_PAIR * symbols + symbols - n
        pair_variance = (2 * n * (n - 1) * (TEXT_PAIR - TEXT_PAIR ** 2)
                         + 4 * n * (n - 1) * (n - 2) * (TEXT_TRIPLE - TEXT_PAIR ** 2))
        uneven = (expected - chi) / (F.sqrt(pair_variance) * symbols / n)
        runs = (switches - (n - 1) * TEXT_SWITCH) / F.sqrt((n - 1) * TEXT_SWITCH * (1 - TEXT_SWITCH))
        serial = let(total / n, serial_score)
        return F.when(F.abs(serial) > 3.3, F.lit(1.0)).otherwise(_tail((uneven + runs) / math.sqrt(2)))

    return let(codes, tests)


def random_tokens(text: Column, rate: float) -> Column:
    """Spans of tokens that are too random for writing, at false-discovery ``rate`` per text.

    Benjamini-Hochberg over the text's tokens; a token's share of the rate
    grows with its length, as short tokens look random by chance more often.
    """
    found = spans_of(text, "random", TOKEN, 0, 20)

    def controlled(spans: Column) -> Column:
        mean = F.aggregate(spans, F.lit(0.0), lambda t, s: t + (s["end"] - s["start"])) / F.size(spans)
        tested = F.sort_array(F.transform(spans, lambda s: F.struct(
            (against_text(F.substring(text, s["start"] + 1, s["end"] - s["start"]))
             * mean / (s["end"] - s["start"])).alias("p"), s.alias("span"))))
        return let(tested, lambda ranked: let(
            F.array_max(F.transform(ranked, lambda r, k: F.when(
                r["p"] * F.size(ranked) <= (k + 1) * F.lit(rate), k))),
            lambda last: F.transform(F.filter(ranked, lambda r, k: k <= F.coalesce(last, F.lit(-1))),
                                     lambda r: r["span"])))

    return let(found, lambda s: F.when(F.size(s) > 0, controlled(s)).otherwise(_no_spans()))


def find_secrets(docs: DataFrame, text: str = "text", rate: float = 0.001) -> DataFrame:
    """Add ``format_spans`` and ``secret_spans`` to every row.

    ``format_spans`` holds the matches of the fixed formats; ``secret_spans``
    holds these plus random tokens that overlap none of them, both as
    (start, kind, end) ordered by start. Offsets count code points and ends are
    exclusive. A NULL text has no spans. Existing columns with these two names
    are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.drop("format_spans", "secret_spans")
    by_kind = []
    for kind, pattern, group, least in FORMATS:
        spans = spans_of(whole, kind, pattern, group, least)
        test = HINTS.get(kind, pattern)
        by_kind.append(F.when(whole.rlike(test), spans).otherwise(_no_spans()))
    order = {kind: i for i, (kind, *_) in enumerate(FORMATS)}

    def ordered(spans: Column) -> Column:
        rank = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
        keyed = F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.coalesce(F.element_at(rank, s["kind"]), F.lit(99)).alias("rank"), s.alias("span")))
        return F.transform(F.sort_array(keyed), lambda k: k["span"])

    rows = rows.withColumn("format_spans", ordered(F.concat(*by_kind)))
    random = F.when(whole.rlike(TOKEN), random_tokens(whole, rate)).otherwise(_no_spans())
    new = F.filter(random, lambda r: ~F.exists(
        "format_spans", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    return rows.withColumn("secret_spans", ordered(F.concat("format_spans", new)))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans become one mark."""
    done = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] >= acc["at"], F.concat(acc["parts"], F.array(
                F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mark)))).otherwise(acc["parts"]).alias("parts")))
    return F.when(F.size(spans) > 0, let(done, lambda d: F.concat(
        F.concat_ws("", d["parts"]), F.substring(text, d["at"] + 1, F.length(text))))).otherwise(text)
