"""Finding credentials in text, as spans, with Spark's own functions only.

Three kinds of secrets have a fixed form: assignments such as
``api_key = "..."``, cloud access key ids, and long lower-case hex strings.
Others look like nothing but noise. Those are looked for in what the fixed
forms leave of each run of token characters. Ordinary parts between separators
(words, numbers, UUIDs, placeholders) are left out, and a sliding window scans
each piece that remains: the window's Shannon entropy is kept up to date from
the counts of the character that enters and the one that leaves, against what
random strings of the window's length and character class have.

Spans count code points; the end is exclusive. Defined results: a NULL or
empty text has no spans; equal rows give equal results; texts of any length
are scanned whole; columns of the input stay, except one named ``found``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.columns import put_back, set_apart
from salesmart.sources.tables import read_table

#: Names of the kinds, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "entropy")
#: A secret's name, an assignment sign and the value (group 2).
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_VALUE = 8
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"

#: Characters in a window; a piece shorter than the longest window is one window.
SHORTEST, WINDOW = 16, 24
#: Longer runs are cut into blocks of so many characters.
BLOCK = 256
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Stands for each character of a text that is known already.
TAKEN = "\x00"
UUID = r"(?<![0-9A-Za-z])[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9A-Za-z])"
_END = r"(?![A-Za-z0-9])"
#: Parts between separators that are no secrets: words, also joined like InThisName or numbered, numbers, and marked placeholders.
ORDINARY = (
    r"(?=[A-Za-z0-9]{4})(?:"
    rf"(?:(?:[A-Z]?[a-z]{{2,}}+)++|[A-Z]++)[0-9]{{0,4}}+{_END}|[0-9]++{_END}"
    r"|[A-Za-z0-9]*?(?i:example|placeholder|changeme|xxxx))"
)
#: What lies between ordinary parts and known spans, without the separators next to those.
PIECE = (
    rf"(?<![A-Za-z0-9])(?!(?<=\x00)[+/_-])(?=[A-Za-z0-9+/_-]{{{SHORTEST}}})"
    rf"(?:[+/_-](?!{ORDINARY}|\x00)|(?!{ORDINARY})[A-Za-z0-9]++)++={{0,2}}+"
)
#: Pieces of short words and numbers only.
SHORT_WORDS = rf"^(?:(?:[A-Za-z][a-z]*+|[A-Z]++)[0-9]{{0,4}}+{_END}|[0-9]++{_END}|[+/_=-]++)++$"
#: Windows with one kind of characters are words or numbers.
ONE_KIND = r"^(?:[^0-9A-Z]+|[^0-9a-z]+|[^A-Za-z]+)$"
#: Character classes of windows and how many characters random strings of each draw from; the first that fits counts.
CLASSES = ((r"^(?:[0-9a-f]+|[0-9A-F]+)$", 16), (r"^[^A-Z]+$", 36), (r"^[^a-z]+$", 32), (r"", 62))
#: Bits per character that a window may lie below the mean of random strings; some 98 % of them lie above that.
MARGIN = 0.4


def _most_repeats(symbols: int, window: int) -> float:
    """The largest sum of c * log2(c) over character counts c at which a window counts as random."""
    share = 1 / symbols
    chance = lambda c: math.comb(window, c) * share**c * (1 - share) ** (window - c)
    return symbols * sum(chance(c) * c * math.log2(c) for c in range(2, window + 1)) + MARGIN * window


def _spans(text: Column, pattern: str, kind: int) -> Column:
    """Spans of all matches: the pieces between matches tell where each one starts."""
    walked = F.aggregate(
        F.arrays_zip(
            F.split(text, pattern, -1).alias("gap"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
        ),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int,hit:string>>").alias("spans")),
        lambda state, x: F.struct(
            (state["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["hit"]), F.lit(0))).alias("at"),
            F.when(x["hit"].isNull(), state["spans"])
            .otherwise(
                F.array_append(
                    state["spans"],
                    F.struct(
                        (state["at"] + F.length(x["gap"])).alias("start"),
                        F.lit(kind).alias("kind"),
                        (state["at"] + F.length(x["gap"]) + F.length(x["hit"])).alias("end"),
                        x["hit"].alias("hit"),
                    ),
                )
            )
            .alias("spans"),
        ),
    )
    return F.when(text.rlike(pattern), walked["spans"])


def _is_random(run: Column) -> Column:
    """Whether some window of ``run`` is random, in time proportional to its length.

    The run is cut into blocks, each with the start of the next one behind it, so every window
    lies in a block and no step has to walk far; the search ends with the first block that has one.
    """
    blocks = F.split(run, rf"(?<=\G.{{{BLOCK}}})")

    def random(blocks: Column) -> Column:
        whole = F.transform(blocks, lambda b, i: F.concat(b, F.coalesce(F.substring(F.get(blocks, i + 1), 1, WINDOW - 1), F.lit(""))))
        # Windows that end in a short last block begin in the one before.
        full = F.filter(whole, lambda b, i: (i == 0) | (F.length(b) >= WINDOW))
        return F.exists(full, _has_random_window)

    # As a lambda's variable the blocks are cut once and not again for each of them.
    return F.when(F.length(run) > BLOCK, F.get(F.transform(F.array(blocks), random), 0)).otherwise(_has_random_window(run))


def _has_random_window(run: Column) -> Column:
    """Whether some window of ``run`` reaches the entropy of its character class.

    With n characters in the window, entropy = log2(n) - sum(c * log2(c)) / n
    over the counts c. Only two counts change per step, so the sum is
    corrected by what those two contribute before and after.
    """
    part = lambda c: F.when(c > 1, c * F.log2(c)).otherwise(F.lit(0.0))
    width = F.least(F.length(run), F.lit(WINDOW))
    place = lambda i: F.when(i > 0, F.instr(F.lit(ALPHABET), F.substring(run, i, F.lit(1)))).otherwise(F.lit(0))

    def step(state: Column, i: Column) -> Column:
        window = F.substring(run, i - width + 1, width)
        return _moved(state, F.struct(place(i).alias("enter"), place(i - width).alias("leave")), part, _most(window, width), i >= width, _loosest(width))

    start = F.struct(
        F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(False).alias("random")
    )
    return F.aggregate(F.sequence(F.lit(1), F.length(run)), start, step)["random"]


def _most(window: Column, width: Column) -> Column:
    """``_most_repeats`` for the class of ``window``; below any sum if it has one kind of characters."""
    most = F.when(window.rlike(ONE_KIND), F.lit(-1.0))
    for pattern, symbols in CLASSES:
        limits = F.array(*[F.lit(_most_repeats(symbols, n)) for n in range(SHORTEST, WINDOW + 1)])
        most = most.when(window.rlike(pattern), F.get(limits, width - SHORTEST))
    return most


def _loosest(width: Column) -> Column:
    """No class lets more than this pass, so few windows have to be matched with the patterns of the classes."""
    limits = [max(_most_repeats(symbols, n) for _, symbols in CLASSES) for n in range(SHORTEST, WINDOW + 1)]
    return F.get(F.array(*[F.lit(x) for x in limits]), width - SHORTEST)


def _moved(state: Column, move: Column, part, most: Column, full: Column, loosest: Column) -> Column:
    enter, leave = move["enter"], move["leave"]
    came = F.element_at(state["counts"], enter)
    went = F.when(leave > 0, F.element_at(state["counts"], F.greatest(leave, F.lit(1))))
    same = enter == leave
    total = state["sum"] + F.when(same, F.lit(0.0)).otherwise(
        part(came + 1) - part(came) + F.coalesce(part(went - 1) - part(went), F.lit(0.0))
    )
    counts = F.transform(
        state["counts"], lambda c, k: c + (k + 1 == enter).cast("int") - (k + 1 == leave).cast("int")
    )
    return F.struct(
        counts.alias("counts"), total.alias("sum"), (state["random"] | (full & (total <= loosest) & (total <= most))).alias("random")
    )


def _replaced(text: Column, spans: str, fill) -> Column:
    """``text`` with each of ``spans``, ordered by start, replaced by ``fill`` of the place reached so far and the span."""
    return F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda state, s: F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.concat(state["out"], F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0))), fill(state["at"], s)).alias("out"),
        ),
        lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))),
    )


def find_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``found``: all spans of the text, ordered by start, then by kind."""
    body = F.coalesce(F.col(text), F.lit(""))
    value_lengths = F.transform(F.regexp_extract_all(body, F.lit(ASSIGN), F.lit(2)), F.length)
    none = F.array().cast("array<struct<start:int,kind:int,end:int,hit:string>>")
    patterns = df.withColumns(
        {
            "_assign": F.filter(_spans(body, ASSIGN, 0), lambda s, i: F.get(value_lengths, i) >= ASSIGN_VALUE),
            "_access": _spans(body, ACCESS, 1),
            "_hex": _spans(body, HEX, 2),
        }
    )
    known = F.array_sort(F.concat(*[F.coalesce(F.col(c), none) for c in ("_assign", "_access", "_hex")]))
    # Characters keep their places, so spans of what is left are spans of the text.
    taken = lambda at, s: F.repeat(F.lit(TAKEN), F.greatest(s["end"] - F.greatest(s["start"], at), F.lit(0)))
    left = F.when(F.size("_known") > 0, _replaced(body, "_known", taken)).otherwise(body)
    pieces = patterns.withColumn("_known", known).withColumn("_left", F.regexp_replace(left, UUID, TAKEN * 36))
    fresh = F.filter(
        F.coalesce(_spans(F.col("_left"), PIECE, 3), none),
        lambda r: (F.length(r["hit"]) >= SHORTEST) & ~r["hit"].rlike(SHORT_WORDS) & _is_random(r["hit"]),
    )
    found = F.transform(
        F.array_sort(F.concat("_known", fresh)),
        lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")),
    )
    return pieces.withColumn("found", found).drop("_assign", "_access", "_hex", "_known", "_left")


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: counts per fixed form, a digest of those spans, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "found")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(_listed(F.filter("found", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Every row, with each secret in its text replaced by ``mask``; overlapping secrets share one."""
    rows, names = set_apart(docs)
    own = F.col(names[text])
    rebuilt = _replaced(own, "found", lambda at, s: F.when(s["start"] >= at, F.lit(mask)).otherwise(F.lit("")))
    return put_back(find_secrets(rows, names[text]).withColumn(names[text], F.when(F.size("found") > 0, rebuilt).otherwise(own)), names)
