"""Rearranged texts against cuts found with a regular expression, and their exact restoring."""

import hashlib
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kennel.llm.fill_middle import cut_places, fill_in_middle, restored

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.DOTALL)


def by_hand(doc_id, text):
    digits = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digits[k:k + 8], 16) for k in (0, 8, 16, 24))
    text = text or ""
    units = UNIT.findall(text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("abzAZ@[`{ 1\x00é€🐾"), st.characters(exclude_categories=["Cs"]))),
       st.integers(0, 2 ** 32 - 1), st.integers(0, 2 ** 32 - 1))
def test_cuts_stand_after_whole_units(text, first, second):
    units = UNIT.findall(text)
    want = sorted((first % (len(units) + 1), second % (len(units) + 1)))
    places = [len("".join(units[:k]).encode()) for k in want]
    assert cut_places(text.encode(), first, second) == (len(units), *places)


def test_outputs_and_exact_restoring(spark, odd):
    rng = random.Random(6)
    texts = ["".join(rng.choice(["word", "Ab", " ", "\n", "é", "🐾", "<", "S>", "P", "9"]) for _ in range(rng.randrange(60)))
             for _ in range(150)] + ["<P> is a mark", "", None, "x" * 100_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").union(odd.select("doc_id", "text"))
    found = fill_in_middle(rows).withColumn("again", restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == rows.count() and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert (r.units, r.form, r.prefix_chars, r.middle_chars, r.output) == by_hand(r.doc_id, r.text)
        assert r.again == (r.text or "")


def test_columns_with_the_same_names_and_empty_tables(spark, odd, empty):
    clashing = odd.select("doc_id", F.col("text").alias("output"), F.lit(1).alias("units"), F.lit(2).alias("a.b"))
    got = fill_in_middle(clashing, text="output").collect()
    assert sorted(r.output for r in got) == sorted(r.output for r in fill_in_middle(odd).collect())
    assert fill_in_middle(empty).count() == 0
