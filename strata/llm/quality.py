"""Quality rules of texts, judged once and kept as bits.

The ledger holds, for every document, what was measured and one bit for each
rule that it fails. A policy is only a set of rules, so a new policy, or the
question what a rule alone costs, reads the small ledger and no text. All steps
are built-in functions on single rows: nothing is shuffled to judge a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
_SPACE = " \t\n\x0b\x0c\r"
_GAP = r"[\x20\x09-\x0D]+"

#: What a document fails by; the place in this list is the bit. Add new rules at the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "symbols": "100 * n_symbols > 10 * n_words",
    "words_without_letters": "100 * n_letter_words < 60 * n_words",
    "capitals": "100 * n_capitals > 50 * word_chars",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 10 * n_words",
}

#: Rules that reject, by version. Word length is measured but rejects nothing:
#: scripts without spaces have long words.
POLICIES = {
    1: ["few_words", "repeated_words"],
    2: ["few_words", "repeated_words", "repeated_lines", "symbols", "words_without_letters", "capitals"],
}
BASE, LATEST = 1, 2


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _covered(hashes: Column) -> Column:
    """How many words lie in windows whose hash occurs twice or more in ``hashes``."""

    def places(ordered: Column) -> Column:
        twin = lambda x, i: x["hash"].eqNullSafe(F.get(ordered, i - 1)["hash"]) | x["hash"].eqNullSafe(F.get(ordered, i + 1)["hash"])
        return F.sort_array(F.transform(F.filter(ordered, twin), lambda x: x["place"]))

    ordered = F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("place"))))
    start = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
    step = lambda seen, x: F.struct((seen["words"] + F.least(F.lit(WINDOW), x - seen["last"])).alias("words"), x.alias("last"))
    return F.aggregate(_let(ordered, places), start, step, lambda seen: seen["words"])


def measure(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The id of every row and what the rules need to know of its whole text.

    Words are parted by white space (space and the control characters 9 to 13).
    NULL counts as an empty text, for which every number is 0. Rows that repeat
    an id are measured one by one; other columns are left out.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    bare = F.btrim("text", F.lit(_SPACE))
    rows = rows.withColumns({
        "words": F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, _GAP)),
        "lines": F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != ""),
    })
    following = lambda word, i: F.xxhash64(word, *[F.col("words")[i + k] for k in range(1, WINDOW)])
    first = F.slice("words", F.lit(1), F.greatest(F.size("words") - (WINDOW - 1), F.lit(0)))
    rows = rows.withColumn("hashes", F.transform(first, following))
    without = lambda pattern: F.length("text") - F.length(F.regexp_replace("text", pattern, ""))
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    numbers = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": without(r"[#*$%&|<>]+"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.when(repeats, _covered(F.col("hashes"))).otherwise(0),
        "n_lines": F.size("lines"),
        "n_letter_words": F.size(F.filter("words", lambda word: word.rlike(r"\p{L}"))),
        "n_capitals": without(r"\p{Lu}+"),
    }
    return rows.select("doc_id", *[number.cast("long").alias(name) for name, number in numbers.items()])


def ledger(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``measure`` with ``failed``: bit i is set where the document fails the i-th of ``RULES``."""
    bits = [F.when(F.expr(fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, fails in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs, doc_id, text).withColumn("failed", failed)


def mask(policy: int) -> int:
    """The bits of the rules that reject under a policy."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def rejected(policy: int) -> Column:
    """Whether a row of the ledger is rejected under a policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) != 0


def ablation(judged: DataFrame, policy: int = LATEST, by: tuple[str, ...] = ()) -> DataFrame:
    """What each rule of a policy does, from the ledger alone.

    One row for each rule (and each value of the columns ``by``): ``n_failed``
    documents fail it, ``n_alone`` of them fail no other rule of the policy and
    would be kept without it, and ``n_kept`` are kept under the whole policy.
    Documents are counted by their bits first, so few rows are compared with
    the rules. An empty ledger gives no row.
    """
    bits = F.col("failed").bitwiseAND(F.lit(mask(policy)))
    counts = judged.groupBy(*by, bits.alias("_bits")).agg(F.count(F.lit(1)).alias("_n"))
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit")) for rule in POLICIES[policy]])
    each = counts.withColumn("_rule", F.explode(rules))
    total = lambda where: F.coalesce(F.sum(F.when(where, F.col("_n"))), F.lit(0)).cast("long")
    return each.groupBy(*by, F.col("_rule.rule").alias("rule")).agg(
        total(F.col("_bits").bitwiseAND(F.col("_rule.bit")) != 0).alias("n_failed"),
        total(F.col("_bits") == F.col("_rule.bit")).alias("n_alone"),
        total(F.col("_bits") == 0).alias("n_kept"),
    )
