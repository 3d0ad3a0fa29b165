"""Benchmark items in documents against a plain count of shared shingles."""

import random

from heatwatch.llm.decontamination import contained_items, drop_contaminated
from heatwatch.llm.words import plain_words


def shingles(text, width=5):
    words = plain_words(text)
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_pairs_equal_a_plain_count(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(60)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(3, 60)))) for i in range(40)]
    items += [(50, None), (51, ""), (None, items[0][1]), (52, items[1][1])]
    docs = []
    for doc in range(120):
        inside = rng.choice(items)[1] or ""
        part = inside.split()
        if part and doc % 3:
            part[rng.randrange(len(part))] = "changed"
        docs.append((doc, " ".join([*rng.choices(words, k=rng.choice([0, 5, 900])), *part, *rng.choices(words, k=5 * (doc % 2))])))
    docs += [(200, None), (201, ""), (None, items[3][1]), (202, (items[9][1] + "!").upper())]
    want = set()
    for doc, text in docs:
        for item, item_text in items:
            need = shingles(item_text)
            both = need & shingles(text, min(5, len(plain_words(item_text)) or 1))
            if doc is not None and item is not None and need and len(both) >= 0.8 * len(need) - 1e-9:
                want.add((doc, item, round(len(both) / len(need), 6)))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    found = contained_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(want) > 30
    assert {(r.doc_id, r.item_id, round(r.containment, 6)) for r in found} == want


def test_documents_with_items_go_whatever_their_ids(spark):
    item = "which of these seven answers is the right one"
    rows = [(1, f"Well: {item}?", "a"), (1, "clean text of five words", "b"), (None, item, "c"), (None, None, "d"), (2, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.item or "" for r in kept.collect()) == ["", "b", "d"]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 5
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0


def test_short_items_are_found_inside_longer_texts(spark):
    docs = [(1, "Paris is the capital of France, as all know."), (2, "The capital of old France"), (3, "capital of France"), (4, "capital")]
    items = [(1, "capital of france"), (2, "capital of france"), (3, "France?")]
    found = contained_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (1, 2), (3, 1), (3, 2), (1, 3), (2, 3), (3, 3)}


def test_a_shared_phrase_makes_no_candidates(spark):
    phrase = "choose the one best answer"
    own = [" ".join(f"{kind}{i}x{j}" for j in range(12)) for kind in "di" for i in range(3000)]
    docs = spark.createDataFrame([(i, f"{phrase} {own[i]}") for i in range(3000)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"{phrase} {own[3000 + i]}") for i in range(3000)] + [(-1, own[7])], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in contained_items(docs, items).collect()] == [(7, -1)]


def test_repeated_ids_take_their_best_row(spark):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, item), (1, item), (1, item[:-4]), (1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (1, "something else entirely, not in any text")], "item_id long, text string")
    assert [tuple(r) for r in contained_items(docs, items).collect()] == [(1, 1, 1.0)]
