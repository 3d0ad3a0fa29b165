"""Token rollup: signed batches, repeated commits and unfinished attempts."""

import os

import pytest

from heatwatch.llm.token_counts import TokenRollup, _encoding, counted, signed_deltas, text_tokens

SCHEMA = "source string, lang string, text string"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def totals(rollup):
    return {(r.source, r.lang): (r.documents, r.tokens) for r in rollup.totals().collect()}


def test_batches_add_up_and_count_once(spark, vocabulary, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    assert totals(rollup) == {}
    first = counted(spark.createDataFrame([("a", "en", "one two"), ("a", "en", None), (None, "de", "drei"), (None, "de", "")], SCHEMA), vocabulary)
    assert rollup.commit("1", signed_deltas(added=first))
    start = totals(rollup)
    assert start[("a", "en")][0] == 2 and start[(None, "de")][0] == 2
    assert not rollup.commit("1", signed_deltas(added=first))
    assert totals(rollup) == start

    old = counted(spark.createDataFrame([("a", "en", "one two")], SCHEMA), vocabulary)
    new = counted(spark.createDataFrame([("a", "en", "one two three four")], SCHEMA), vocabulary)
    rollup.commit("revised", signed_deltas(added=new, removed=old))
    assert totals(rollup)[("a", "en")] == (2, start[("a", "en")][1] + 2)
    gone = counted(spark.createDataFrame([(None, "de", "drei"), (None, "de", "")], SCHEMA), vocabulary)
    rollup.commit("deleted", signed_deltas(removed=gone))
    assert set(totals(rollup)) == {("a", "en")}


def test_attempt_without_commit_is_ignored(spark, vocabulary, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    rows = signed_deltas(added=counted(spark.createDataFrame([("a", "en", "one")], SCHEMA), vocabulary))
    rollup.commit("1", rows)
    before = totals(rollup)
    rows.selectExpr("*", "'2' AS batch", "'lost' AS attempt").write.mode("append").parquet(f"{tmp_path}/deltas")
    assert totals(rollup) == before
    rollup.commit("2", rows)
    assert totals(rollup) == {("a", "en"): (2, 2 * before[("a", "en")][1])}


def test_long_texts_are_counted_whole(vocabulary):
    with open(vocabulary, "rb") as file:
        encoding = _encoding(vocabulary, file.read())
    text = "It's 12 cats,  and\n\n some more... " * 6000
    assert text_tokens(encoding, text) == len(encoding.encode_ordinary(text))
    assert text_tokens(encoding, None) == 0


def test_long_white_space_is_counted_whole(vocabulary):
    with open(vocabulary, "rb") as file:
        encoding = _encoding(vocabulary, file.read())
    for space in (" ", "\n", " \t\n"):
        for before, after in (("", ""), ("a", ""), ("", "b"), ("It's", "12, b"), ("a.", "\x1c."), ("a", " é")):
            text = before + space * 12_000 + after
            assert text_tokens(encoding, text) == len(encoding.encode_ordinary(text))
    assert text_tokens(encoding, "a" + " " * 2_000_000 + "b" + "\n" * 2_000_000) > 2


def test_empty_table(spark, vocabulary, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    assert rollup.commit("1", signed_deltas(added=counted(spark.createDataFrame([], SCHEMA), vocabulary)))
    assert totals(rollup) == {}
