"""Quality rules for texts, softened or sharpened by what is known of their host.

Everything is built from Spark expressions; a text's words never leave its row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domus.llm.batches import without
from domus.operators.keys import stage

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8


def _size(array: Column) -> Column:
    return F.size(array).cast("bigint")


def _repeated_words(starts: Column) -> Column:
    """Words covered by windows that start at the ascending positions ``starts``."""
    step = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-REPEAT_WINDOW).alias("last")),
        lambda a, s: F.struct((a["n"] + F.least(F.lit(REPEAT_WINDOW), s - a["last"])).alias("n"), s.alias("last")),
    )
    return step["n"].cast("bigint")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _joined(hashes: Column, ahead: int) -> Column:
    """Each hash combined with the one ``ahead`` places on."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + ahead)))


def _count_repeats(words: Column) -> Column:
    """Words inside a window of ``REPEAT_WINDOW`` words that the text holds at least twice."""

    def locate(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(placed, lambda p: _repeated_words(F.sort_array(F.transform(_equal_neighbours(p), lambda x: x["i"]))))

    # windows of 2, 4 and 8 words, each from two halves
    single = F.transform(words, lambda w: F.xxhash64(w))
    pairs = _let(single, lambda h: _joined(h, 1))
    fours = _let(pairs, lambda h: _joined(h, 2))
    hashes = _let(fours, lambda h: _joined(h, 4))
    windows = F.slice(hashes, F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    # only texts with a repeated window pay for the sort that finds where it is
    found = _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), locate(h)))
    return F.coalesce(F.when(F.size(words) > REPEAT_WINDOW, found), F.lit(0).cast("bigint"))


def _equal_neighbours(placed: Column) -> Column:
    near = lambda i: F.get(placed, i)["h"]
    return F.filter(placed, lambda p, i: F.coalesce(p["h"] == near(i - 1), F.lit(False)) | F.coalesce(p["h"] == near(i + 1), F.lit(False)))


def measure(documents: DataFrame) -> DataFrame:
    """``documents`` with word, symbol, line and repetition counts of the whole ``text``.

    ``n_repeat_words`` counts words inside an 8-word window that occurs at least
    twice in the text; windows are compared by 64-bit hash. A null text measures 0.
    Columns named like the results are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    counted = _let(
        words,
        lambda w: F.struct(
            _size(w).alias("n_words"),
            F.aggregate(w, F.lit(0).cast("bigint"), lambda n, x: n + F.length(x)).alias("word_chars"),
            _count_repeats(w).alias("n_repeat_words"),
        ),
    )
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    symbols = F.when(text.rlike(f"[{SYMBOLS}]"), F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).otherwise(0)
    columns = ["n_words", "word_chars", "n_repeat_words", "n_symbols", "n_dup_lines"]
    # inline hands the counts on as columns, so that later steps don't count again
    return without(documents, columns).select(
        "*",
        symbols.cast("bigint").alias("n_symbols"),
        _let(lines, lambda x: _size(x) - _size(F.array_distinct(x))).alias("n_dup_lines"),
        F.inline(F.array(counted)).alias(*columns[:3]),
    )


def failed_rules() -> Column:
    """Whether a measured text is too short or too repetitive."""
    return F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")


def soft_failures() -> Column:
    """Whether a measured text breaks a weaker rule: many symbols, odd word lengths, or repeated lines."""
    return F.expr("20 * n_symbols > n_words or word_chars < 2 * n_words or word_chars > 15 * n_words or n_dup_lines > 2")


def host_rates(measured: DataFrame, host: str) -> DataFrame:
    """(host, n, rate): each host's rate of weaker failures, shrunk towards all hosts' rate.

    The beta prior is empirical: its mean is the hosts' mean rate and its weight
    comes from how much their rates vary beyond chance (method of moments), so a
    host with few documents is judged mostly by the others.
    """
    hosts = measured.groupBy(F.col(host).alias("_host")).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("_soft").cast("bigint")).alias("k"))
    prior = hosts.agg(
        (F.sum("k") / F.sum("n")).alias("mean"),
        F.count(F.lit(1)).alias("hosts"),
        F.sum("n").alias("total"),
        F.sum(F.col("k") * F.col("k") / F.col("n")).alias("squares"),
    ).first()
    mean = prior["mean"] or 0.0
    total, count = float(prior["total"] or 0), prior["hosts"] or 0
    chance = mean * (1 - mean)
    # variance of true rates between hosts, weighted by documents
    between = ((prior["squares"] or 0.0) / total - mean * mean - chance * max(count - 1, 0) / total) if total else 0.0
    weight = min(1e6, max(1.0, chance / between - 1)) if between > 1e-9 else 1e6
    return hosts.select("_host", "n", ((F.col("k") + mean * weight) / (F.col("n") + weight)).alias("rate"))


def apply_quality_rules(
    documents: DataFrame, host: str = "source", max_host_rate: float = 0.5, drop: list[str] | None = None
) -> DataFrame:
    """``documents`` with the counts of :func:`measure`, ``base_failed``, ``host_rate`` and ``kept``.

    A text that fails the base rules goes. One that only breaks a weaker rule goes
    too if its host's shrunk failure rate is above ``max_host_rate``; all others
    stay. Documents without a host form a host of their own. Repeated rows count
    and are judged one by one; columns named like the results are replaced, those
    in ``drop`` are not returned.

    The measured table is written once to the shared work folder, since the hosts'
    record and the verdicts both read it. Hosts are counted with map-side sums, so a
    huge host costs each task one row, and their verdicts are joined by the host's
    name, which adaptive execution broadcasts or splits.
    """
    rules = {"base_failed": failed_rules(), "_soft": soft_failures()}
    measured = stage(without(measure(documents), drop or []).withColumns(rules), "quality")
    rates = host_rates(measured, host).select("_host", F.col("rate").alias("host_rate"))
    joined = without(measured, ["host_rate", "kept"]).join(rates, F.col(host).eqNullSafe(F.col("_host")), "left")
    return joined.withColumn("kept", F.expr(f"not base_failed and not (_soft and host_rate > {max_host_rate})")).drop("_host", "_soft")
