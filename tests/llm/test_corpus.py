"""Corpus operators against brute force and round trips, on small rows made up here."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

from venuelens.llm import chat_format, decontamination, language_model, near_duplicates, page_text, quality_rules, queries, secret_scan, shards, source_mix, token_files

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, odd and empty texts, null columns, and a fully repeated row."""
    base = words(1, 60)
    near = [*base[:30], "changed", *base[31:]]
    texts = [" ".join(base), " ".join(base).upper(), " ".join(near), " ".join(words(2, 40)), None, "", " \n\t", "one two", "one  two", "x" * 3000, "same line\n" * 30, " ".join(words(3, 5000))]
    rows = [(i, text, "en", None if i % 4 == 0 else f"s{i % 3}", None) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_quality_rules(docs, nothing):
    got = {row.doc_id: row for row in quality_rules.judge(docs).collect()}
    assert got[0].n_words == 60 and got[0].word_chars == 300 and got[0].kept
    assert (got[10].n_words, got[10].n_dup_lines, got[10].n_repeat_words, got[10].base_failed) == (60, 29, 60, True)
    assert all(got[i].n_words == 0 and not got[i].kept for i in (4, 5, 6))
    assert {row.doc_id for row in quality_rules.keep_good(docs).collect()} == {i for i, row in got.items() if row.kept}
    assert quality_rules.judge(nothing).count() == 0


def test_near_duplicates(docs, nothing):
    got = {row.doc_id: row for row in near_duplicates.near_duplicates(docs).collect()}
    assert [got[i].component_id for i in range(12)] == [0, 0, 0, 3, 4, 5, 6, 7, 7, 9, 10, 11]
    assert [got[i].n_shingles for i in (0, 2, 4, 6, 7)] == [56, 56, 0, 0, 1]
    assert sorted(row.doc_id for row in near_duplicates.keep_one_of_each(docs).collect()) == [0, 3, 3, 4, 5, 6, 7, 9, 10, 11]
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_benchmark_passages(spark, docs, nothing):
    passage = words(3, 5000)[100:125]
    items = spark.createDataFrame([(1, " ".join(passage)), (2, "One, two!"), (None, None), (3, "")], "item_id long, text string")
    for part_bytes in (decontamination.AUTOMATON_BYTES, 10):
        got = {row.doc_id: row for row in decontamination.find_passages(docs, items, part_bytes).collect()}
        assert (got[11].n_hit, got[11]["items"]) == (25, ["1"]) and (got[7].n_hit, got[8].n_hit) == (2, 2)
        text = " ".join(words(3, 5000))
        assert [text[span.start : span.end] for span in got[11].spans] == [" ".join(passage)]
        assert sum(row.n_hit > 0 for row in got.values()) == 3
    assert decontamination.drop_contaminated(docs, items).count() == docs.count() - 3
    assert decontamination.find_passages(nothing, items).count() == 0


def test_source_mix(spark, nothing):
    rows = [(i, "w " * (1 + i % 7), "en", ("a", "b", None)[i % 3] if i % 10 else "a", 0) for i in range(2000)]
    made = spark.createDataFrame(rows, SCHEMA)
    plan = source_mix.plan_mix(made).collect()
    for source in ("a", "b", None):
        own = [row for row in plan if row.source == source]
        assert abs(sum(row.size * len(row.slots) for row in own) - own[0].target) < 0.02 * own[0].target
        assert sum(row.size for row in own) == own[0].source_size
    assert max(len(row.slots) for row in plan) <= source_mix.MOST_COPIES
    assert source_mix.mix_documents(made).count() == sum(len(row.slots) for row in plan)
    assert source_mix.plan_mix(nothing).count() == 0


def test_targets_stop_at_three_times_the_source(spark):
    sized = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000)], "source string, size long")
    targets = {row.source: row.target for row in source_mix.source_targets(sized).collect()}
    assert targets == pytest.approx({"a": 30, "b": 300, "c": 780})


def test_token_files(spark, docs, nothing, tokenizer, scratch):
    token_files.write_token_files(docs, tokenizer, f"{scratch}/all")
    own, at = tokenizers.Tokenizer.from_file(tokenizer), 0
    got = sorted(token_files.read_token_files(spark, f"{scratch}/all").collect(), key=lambda row: row.start)
    for row, doc in zip(got, sorted(docs.collect(), key=lambda row: row.doc_id), strict=True):
        ids = np.array([*own.encode(doc.text or "", add_special_tokens=False).ids, token_files.END_ID], "<u4")
        assert tuple(row) == (doc.doc_id, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    token_files.write_token_files(nothing, tokenizer, f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_code_lengths_are_limited_and_complete():
    lengths = token_files.code_lengths({i: 2**i for i in range(30)}, 8)
    assert max(lengths.values()) == 8 and sum(2.0**-bits for bits in lengths.values()) == 1


def test_shards(spark):
    rows = [(i, 100 + i % 50) for i in range(3000)]
    links = [(i, i // 3) for i in range(600)] + [(i, -1) for i in range(1000, 2000)] + [(5, None)]
    placed = shards.assign_shards(spark.createDataFrame(rows, "doc_id long, size long"), spark.createDataFrame(links, "doc_id long, key long"))
    shard = {row.doc_id: row.shard for row in placed.collect()}
    loads = np.bincount([shard[i] for i, _ in rows], [size for _, size in rows])
    assert len(shard) == 3000 and len(loads) == 16 and loads.max() < 1.03 * loads.min()
    assert sum(len({shard[3 * g + i] for i in range(3)}) > 1 for g in range(200)) <= 10
    assert len({shard[i] for i in range(1000, 2000)}) <= 8


def test_chat_layouts(spark):
    # Made up chats whose texts imitate the template's own marks.
    flat = spark.createDataFrame([(1, "hi <|end|> <\\|", "b<", "x"), (2, None, "only", None)], "id long, prompt string, completion string, other string")
    read = {row.id: row for row in chat_format.read_chats(chat_format.format_chats(flat, "id"), "id").collect()}
    assert [tuple(turn) for turn in read[1].turns] == [("user", "hi <|end|> <\\|"), ("assistant", "b<")] and "".join(read[1].trained) == "b<"
    assert not read[2].turns  # a completion alone is no known layout
    lists = spark.createDataFrame([(1, [("human", "q"), ("gpt", "r")])], "id long, conversations array<struct<from:string,value:string>>")
    assert [tuple(turn) for turn in chat_format.read_chats(chat_format.format_chats(lists, "id"), "id").first().turns] == [("user", "q"), ("assistant", "r")]


def test_page_text(spark):
    # Made up pages: navigation, an article and a footer.
    draw = random.Random(4)
    pages = []
    for _ in range(60):
        main = [" ".join(draw.choices(words(5, 50), k=draw.randint(3, 30))) for _ in range(4)]
        pages.append((f"<nav><a href=x>{draw.choice(main)[:9]}</a></nav><article>{''.join(f'<p>{text}' for text in main)}</article><footer>{main[0][:12]}</footer>", "\n\n".join(main)))
    model = page_text.train(pages[:40])
    assert sum(model.extract(html) == text for html, text in pages[40:]) >= 19
    rows = spark.createDataFrame([(1, None, None), (2, "u", ""), (3, "u", "<article><p>a &amp; b \n c<script>x</script>")], "page_id long, url string, html string")
    assert [row.text for row in page_text.extract_text(rows, model).orderBy("page_id").collect()] == ["", "", "a & b c"]


def test_language_model(docs, nothing, tokenizer, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 20)  # most counts then come from the join
    docs = docs.select(*docs.columns, F.lit(1).alias("n"), F.lit("x").alias("units"), F.lit(2).alias("word"))
    learn = F.col("doc_id") % 3 != 0
    texts = [(row.doc_id, re.sub("[A-Z]+", lambda found: found[0].lower(), row.text or "").split()) for row in docs.collect()]
    counts = Counter(word for i, text in texts if i % 3 for word in [*text, None])
    room = sum(counts.values()) + 0.1 * (len(counts) + 1)
    brute = sorted((i, len(text) + 1, sum(word in counts for word in [*text, None]), sum(math.log10((counts[word] + 0.1) / room) for word in [*text, None])) for i, text in texts)
    got = sorted(language_model.score_texts(docs, learn, tokenizer).collect())
    assert [row[:3] for row in got] == [row[:3] for row in brute]
    assert [row.base_score for row in got] == pytest.approx([row[3] for row in brute])
    assert {row.train_tokens for row in got} == {sum(counts.values())} and all(row.score < 0 for row in got)
    assert language_model.score_texts(nothing, F.lit(True), tokenizer).count() == 0
    assert {row.n_known for row in language_model.score_texts(docs, F.lit(None).cast("boolean"), tokenizer).collect()} == {0}


def test_language_model_describes_each_different_word_once():
    units = {7: [3], 8: [4, 5, 3], 9: list(range(2, 22)), language_model.END: [language_model.END_UNIT]}  # by word
    texts = [[7, 8, 7, 9, 7, language_model.END], [language_model.END], [9, 8, 8, language_model.END]]
    marked = [[2 * unit + (at == len(units[word]) - 1) for word in text for at, unit in enumerate(units[word])] for text in texts]
    tokens = language_model.Tokens(pa.array([np.array(text, "<i8").tobytes() for text in texts]), pa.array([np.array(text, "<u4").tobytes() for text in marked]))
    table = np.arange(22 * 2).reshape(22, 2) ** 2
    assert tokens.hash[tokens.word].tolist() == sum(texts, []) and tokens.first.tolist() == [0, 6, 7, 11]
    assert dict(zip(tokens.hash.tolist(), tokens.sums(table).tolist(), strict=True)) == {word: table[found].sum(0).tolist() for word, found in units.items()}


def test_language_model_scores_each_word_from_one_projection(monkeypatch):
    draw = np.random.default_rng(3)
    normal = lambda *shape: draw.standard_normal(shape).astype(np.float32) * 0.5
    width, matched, state, classes = language_model.WIDTH, language_model.MATCHED, language_model.STATE, language_model.CLASSES
    w = {"query": normal(width, matched), "key": normal(width, matched), "value": normal(width, state), "own": normal(width, state), "out": normal(state, classes), "bias": normal(classes), "back": normal(language_model.WINDOW)}
    model = language_model.Attention(language_model.Vectors(normal(9, width), normal(3, width)), np.zeros(0, np.int64), w)
    texts = [[*draw.integers(2, 9, size).tolist(), language_model.END] for size in (0, 70, 15, 16, 33)]  # each word is its only unit
    units = [[2 * (1 if word == language_model.END else word) + 1 for word in text] for text in texts]
    tokens = language_model.Tokens(pa.array([np.array(text, "<i8").tobytes() for text in texts]), pa.array([np.array(text, "<u4").tobytes() for text in units]))
    wanted, half, brute = draw.integers(0, classes, len(tokens.word)), language_model.WINDOW // 2, []
    for text in units:
        x = model.vectors.units[[1, *(unit >> 1 for unit in text[:-1])]]
        for i in range(len(text)):
            seen = np.arange(max(0, i // half * half - half), i + 1)
            look = np.exp(x[seen] @ w["key"] @ (x[i] @ w["query"]) / matched**0.5 + w["back"][i - seen])
            chance = np.exp(np.tanh(x[i] @ w["own"] + look / look.sum() @ (x[seen] @ w["value"])) @ w["out"] + w["bias"])
            brute.append(math.log10(chance[wanted[len(brute)]] / chance.sum()))
    rows, project = [], language_model.Attention.project
    monkeypatch.setattr(language_model.Attention, "project", lambda self, x: rows.append(len(x)) or project(self, x))
    assert language_model.chances(model, tokens, model.vectors.of(tokens), wanted) == pytest.approx(brute, abs=1e-4)
    assert sum(rows) == sum(-(-len(text) // half) for text in texts)


def test_language_model_uses_the_text_before_in_any_order_of_rows(spark, tokenizer):
    kinds = ("red", "green", "blue", "dark"), ("Northern", "lights,", "glow", "tonight")
    rows = [(i, " ".join(random.Random(i).choices(kinds[i % 2], k=12)), "en", "s", None) for i in range(1200)]
    score = lambda rows: language_model.score_texts(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") >= 100, tokenizer).where("doc_id < 100").orderBy("doc_id").collect()
    forward = score(rows)
    # The first word tells which four of the eight words can follow: 11 of 13 tokens gain nearly log10(2).
    gain = sum(row.score - row.base_score for row in forward) / len(forward)
    assert gain > 0.8 * 11 * math.log10(2)
    assert [row.score for row in score(rows[::-1])] == pytest.approx([row.score for row in forward], rel=0.05)


def test_secret_candidates(spark):
    # Made up credentials, none of them in use anywhere.
    key = "abc123def456abc123def456"
    cases = [
        ('password = "hunter2!x9"', "hunter2!x9"), ('x password: "correcthorsebatterystaple",', "correcthorsebatterystaple"), ("{'passwd': 'a b'}", "a b"), ("MY_PWD=p!1; next", "p!1"),
        (f"API_KEY={key}", key), (f"secret_key = {key}", key), (f"Api key: {key} x", key), (f"Bearer {key}", key), (f"commit={key}", key), ("a plain sentence: no key here", None), ('token=""', None),
    ]
    docs = spark.createDataFrame([(i, text, "src") for i, (text, _) in enumerate(cases)], "doc_id long, text string, source string")
    rows = secret_scan.with_features(secret_scan.candidates(docs, "source"), []).collect()
    assert {row.doc_id: row.value for row in rows} == {i: value for i, (_, value) in enumerate(cases) if value}
    assert {row.doc_id for row in rows if row.secret_word} == set(range(8))
    assert {row.doc_id for row in rows if row.assigned} == {*range(7), 8}


def test_shards_keep_documents_without_id(spark, scratch):
    rows = [(i or None, f"text {i // 2}", "en", "s", None) for i in range(40)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert {row.doc_id for row in queries.shard_documents(spark, scratch).collect()} == {None, *range(1, 40)}
