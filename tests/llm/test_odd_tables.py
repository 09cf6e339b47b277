"""Tables with columns, texts or labels that operators might trip over."""

import os
import random
import tracemalloc
from collections import Counter

from pyspark.sql import functions as F

from venuelens.llm import chat_format, secret_scan, source_mix, token_files
from venuelens.llm.subwords import WordIds

FINDINGS = "value string, path string, before string, after string, is_secret int"


def turns(df) -> dict[int, list[tuple[str, str]]]:
    return {row.id: [tuple(turn) for turn in row.turns] for row in chat_format.read_chats(chat_format.format_chats(df, "id"), "id").collect()}


def test_fields_of_other_layouts_lose_no_turn(spark):
    # Made-up chats: some rows also fill a column that belongs to another layout.
    rows = [(1, 0, "user", "hi", "x", None), (1, 1, "assistant", "yo", None, None), (1, 2, "user", "ok", "y", "z"), (2, None, None, None, None, None)]
    by_turn = spark.createDataFrame(rows, "id long, turn long, role string, text string, prompt string, completion string")
    assert turns(by_turn) == {1: [("user", "hi"), ("assistant", "yo"), ("user", "ok")], 2: [("", "")]}
    told = spark.createDataFrame([(1, "do", "done", "x"), (2, "do", None, None)], "id long, instruction string, output string, prompt string")
    assert turns(told) == {1: [("user", "do"), ("assistant", "done")], 2: [("user", "do")]}
    assert turns(by_turn.limit(0)) == {}
    assert turns(by_turn.union(by_turn))[1] == [("user", "hi")] * 2 + [("assistant", "yo")] * 2 + [("user", "ok")] * 2


def test_secret_scan_without_labels(spark):
    # Made-up credentials, none of them in use anywhere.
    docs = spark.createDataFrame([(1, 'password = "hunter2!x9"', "src"), (2, None, None), (3, "", "src")], "doc_id long, text string, source string")
    nothing = spark.createDataFrame([], FINDINGS)
    assert [tuple(row) for row in secret_scan.find_secrets(docs, nothing).collect()] == [(1, 0, "hunter2!x9", None)]
    assert secret_scan.find_secrets(docs.limit(0), nothing).count() == 0


def test_forest_tells_secrets_from_false_alarms(spark):
    # Made-up findings: mixed keys behind a password's name, plain words and hashes behind harmless ones.
    key = lambda i: f"aB{i * 7919 % 10007}xY{i * 104729 % 99991}qZ"
    rows = [(key(i), "src", f"line {i} password = \"", "\"", 1) for i in range(200)] + [(f"{i * 99991:024d}", "docs/", f"line {i} order ", " sent", 0) for i in range(200)]
    labelled = spark.createDataFrame(rows, FINDINGS)
    docs = spark.createDataFrame([(1, f'password = "{key(501)}"', "src"), (2, f"order {501 * 99991:024d} sent", "docs/")], "doc_id long, text string, source string")
    assert [(row.doc_id, row.value) for row in secret_scan.find_secrets(docs, labelled).collect()] == [(1, key(501))]


def test_ids_do_not_depend_on_which_texts_come_together(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["One two, two.", None, "", "\t a\n\nb ", "Été  one" * 50, "one"]
    words = WordIds(path)
    want = [words.ids(text or "") for text in texts]
    assert words.encode_all(texts) == want and words.encode_all([]) == []
    monkeypatch.setattr("venuelens.llm.subwords.TOGETHER", 1)
    assert WordIds(path).encode_all(texts) == want


def test_ids_of_odd_texts_equal_the_tokenizers():
    words = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    parts = ["a", "B", "it's", "IT'S", " ", "\n", "\x0b", "'", ".", "=", "-", "|", "<", ">", "$", "12", "<|endoftext|>", "<|ENDOFTEXT|>", "É", "e\u0301", "I\u0307", "\u0338", "×", "»", "ß", "日本", "\x02", "\u00a0", "😀"]
    draw = random.Random(2)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(5000)]
    assert words.encode_all(texts) == [words.ids(text) for text in texts]


def test_ids_stay_right_when_few_pieces_fit_into_memory(monkeypatch):
    monkeypatch.setattr("venuelens.llm.subwords.PLACES", 16)
    monkeypatch.setattr("venuelens.llm.subwords.MOST_IDS", 100)
    monkeypatch.setattr("venuelens.llm.subwords.AT_ONCE", 5)
    words = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i in range(40):
        texts = [f"word{j} other{i} \x02{j} a" for j in range(i, i + 1 + i % 30)]
        assert words.encode_all(texts) == [words.ids(text) for text in texts]


def test_remembered_pieces_take_no_further_memory():
    words = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words.encode_all(["one"])
    tracemalloc.start()
    try:
        for begin in range(0, 100_000, 10_000):
            words.encode_all([" ".join(f"w{i:x}" for i in range(begin, begin + 10_000))])
        assert tracemalloc.get_traced_memory()[0] < 2_000_000
    finally:
        tracemalloc.stop()


def test_mix_keeps_columns_named_like_its_own_and_token_files_keep_its_order(spark, scratch):
    rows = [(i, "word " * (1 + i % 5), "ab"[i % 2], 10 * i, -i) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot long, taken_id long")
    source_mix.mix_documents(docs).write.parquet(f"{scratch}/mix")
    mix = spark.read.parquet(f"{scratch}/mix")
    assert set(map(tuple, mix.collect())) <= set(rows) and mix.columns == docs.columns
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(mix, tokenizer, f"{scratch}/tokens", token_files.written_order(mix))
    at = mix.select("doc_id", "source", *(by.alias(f"by_{i}") for i, by in enumerate(token_files.written_order(mix)))).orderBy("by_0", "by_1", "by_2").collect()
    got = token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("start").collect()
    assert [row.doc_id for row in got] == [row.doc_id for row in at]
    # Both sources are spread over the whole file, the heavier one with more documents.
    half = Counter(row.source for row in at[: len(at) // 2]), Counter(row.source for row in at)
    assert all(abs(half[0][source] - half[1][source] / 2) < 0.1 * len(at) for source in "ab")
    assert [str(by) for by in token_files.written_order(docs)] == [str(F.col("doc_id"))]
