"""Counts after edits equal counts of the edited texts. The texts are made up for the test."""

import random

from tokenizers import Tokenizer

from tessera.llm.edit_counts import apply_edits, count_tokens, token_count
from tessera.llm.encode import vocabulary_path

EDITS = "array<struct<start:int,end:int,text:string>>"


def changed(text, edits):
    text = text or ""
    for start, end, new in sorted(edits or [], reverse=True):
        text = text[:start] + (new or "") + text[end:]
    return text


def collection():
    pick = random.Random(9)
    words = ["river", "Über", "it's", "a", "\n", "\t", "  ", "x" * 1500, "12,5", "end.", " ", "\n\n", "été"]
    rows = [(None, None), (None, [(0, 0, "new text")]), ("", [(0, 0, " ")]), ("word " * 3000, [(0, 15000, None)]), ("a b", []), ("word " * 900, [(500, 500, "long " * 9000)])]
    for _ in range(150):
        text = " ".join(pick.choices(words, weights=[9, 5, 5, 9, 2, 1, 1, 0.05, 3, 5, 1, 1, 3], k=pick.choice([3, 300, 2000])))
        places = sorted(pick.sample(range(len(text) + 1), 2 * min(pick.choice([1, 3]), (len(text) + 1) // 2)))
        edits = [(a, min(b, a + pick.choice([0, 1, 9, 4000])), pick.choice([None, "", " ", "x", "\n", "new words here", " and "])) for a, b in zip(places[::2], places[1::2])]
        rows.append((text, edits))
    return rows


def test_counts_follow_edits(spark):
    rows = collection()
    df = spark.createDataFrame([(i, t, e, 5) for i, (t, e) in enumerate(rows)], f"doc_id long, text string, edits {EDITS}, encoded_chars int").repartition(3)
    whole = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    counted = count_tokens(df).withColumn("before", token_count())
    got = apply_edits(counted).withColumn("after", token_count()).collect()
    assert len(got) == len(rows)
    for r in got:
        text, edits = rows[r.doc_id]
        new = changed(text, edits)
        assert r.before == len(whole.encode(text or "", add_special_tokens=False).ids)
        assert (r.text or "") == new
        assert r.after == len(whole.encode(new, add_special_tokens=False).ids), (r.doc_id, edits)
        assert r.char_tree[1] == len(new)


def test_only_touched_parts_are_encoded(spark):
    df = spark.createDataFrame([(1, "some words " * 10_000, [(50_000, 50_003, "new")])], f"doc_id long, text string, edits {EDITS}")
    assert apply_edits(count_tokens(df)).first().encoded_chars < 3000
    assert apply_edits(count_tokens(df.limit(0))).count() == 0
