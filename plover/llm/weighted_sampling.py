"""Fingerprints of texts by consistent weighted sampling.

A text is a set of words, each weighing as much as it is frequent.  A fingerprint holds
samples of it: a word and a level up to its weight.  Two texts draw the same sample with
the chance of their generalised Jaccard similarity, the sum of the lesser weights by that
of the greater, so fingerprints tell how alike texts are without the texts.

For one sample, a word of weight w gets from its hash two Gamma(2, 1) numbers r and c and an
even one b, the same in every text.  Its level is ``t = floor(ln w / r + b)``, and the word
with the least ``c / exp(r (t - b + 1))`` is drawn, with its level.

Words are dealt to parts by their hash, and each part has samples of its own.  So a word
takes part in a few samples only, however many a fingerprint has.  Parts that are empty in
both texts don't count when fingerprints are compared.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.llm.text import ascii_lower

#: Parts of the vocabulary, and samples for each.
PARTS, SAMPLES = 32, 4
#: What stands for the samples of a part without words, in hexadecimal digits; no sample is 0.
_ABSENT = "0000"


def weighted_words(text: Column) -> Column:
    """The words of a text, A-Z in lower case, as an array of hash ``word`` and number ``n``.

    A text without words has a single one that no other text has.
    """
    words = F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    hashes = F.array_sort(F.transform(words, lambda w: F.xxhash64(w)))

    def counted(sorted_hashes: Column) -> Column:
        firsts = F.filter(F.sequence(F.lit(0), F.size(sorted_hashes) - 1),
                          lambda k: (k == 0) | (F.get(sorted_hashes, k) != F.get(sorted_hashes, k - 1)))
        # Binding an array to a variable of its own makes sure that it is computed once.
        return F.transform(F.array(firsts), lambda at: F.transform(at, lambda k, n: F.struct(
            F.get(sorted_hashes, k).alias("word"), (F.coalesce(F.get(at, n + 1), F.size(sorted_hashes)) - k).alias("n"))))[0]

    return F.transform(F.array(hashes), lambda h: F.when(F.size(h) > 0, counted(h)).otherwise(
        F.array(F.struct(F.lit(0).cast("long").alias("word"), F.lit(1).alias("n")))))[0]


def _sample(key: int) -> Column:
    """The least value of a part's words, with 16 bits that stand for the word and its level below it."""
    def even(bits: str) -> str:
        """The product of two numbers between 0 and 1, from the halves of 64 bits."""
        return f"((({bits} & 4294967295L) + 0.5D) * (shiftrightunsigned({bits}, 32) + 0.5D) / 18446744073709551616D)"

    first = f"xxhash64(word ^ {key}L)"
    second = f"xxhash64({first})"
    r, c, b = f"(-ln({even(first)}))", f"(-ln({even(second)}))", f"(shiftrightunsigned(xxhash64({second}), 11) / 9007199254740992D)"
    level = f"floor(log_weight / {r} + {b})"
    value = f"least({c} * exp(-{r} * ({level} - {b} + 1)), 60D)"
    return F.expr(f"min(shiftleft(cast({value} * {1 << 40}D as bigint), 16) | greatest(({first} ^ {level}) & 65535L, 1L))")


def fingerprint_texts(texts: DataFrame, by: list[str], seed: int = 7) -> DataFrame:
    """The columns ``by`` and the ``fingerprint`` of each text in ``texts``, 16 bits a sample in base 64.

    Rows need a ``text`` and different values of ``by``; those with equal ones count as one
    text.  Null texts are empty, and all texts without words have the same fingerprint.
    Equal texts have equal fingerprints in any table, as nothing depends on other rows.

    Samples are aggregated by the columns ``by``.  If ``texts`` is partitioned by one of
    them already, nothing else is shuffled.
    """
    keys = random.Random(seed)
    keys = [keys.getrandbits(62) for _ in range(SAMPLES)]
    words = texts.select(*by, F.inline(weighted_words(F.col("text")))).withColumns(
        {"log_weight": F.log("n"), "part": F.pmod("word", F.lit(PARTS)).cast("int")})
    parts = words.groupBy(*by, "part").agg(*[_sample(key).alias(f"s{k}") for k, key in enumerate(keys)])
    drawn = F.concat(*[F.lpad(F.hex(F.col(f"s{k}").bitwiseAND(65535)), len(_ABSENT), "0") for k in range(SAMPLES)])
    by_part = F.map_from_entries(F.collect_list(F.struct("part", drawn)))
    whole = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda p: F.coalesce(F.try_element_at(F.col("_parts"), p), F.lit(_ABSENT * SAMPLES)))
    return parts.groupBy(*by).agg(by_part.alias("_parts")).select(*by, F.base64(F.unhex(F.array_join(whole, ""))).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """How similar two texts are by their fingerprints: the part of samples that they share, 0 to 1."""
    a, b = (F.regexp_extract_all(F.hex(F.unbase64(f)), F.lit("." * len(_ABSENT)), F.lit(0)) for f in (a, b))
    same = F.zip_with(a, b, lambda x, y: F.when((x != _ABSENT) | (y != _ABSENT), (x == y).cast("double")))
    # Binding the array to a variable makes sure that it is computed once.
    return F.transform(F.array(F.array_compact(same)), lambda s: F.aggregate(s, F.lit(0.0), lambda n, x: n + x) / F.size(s))[0]
