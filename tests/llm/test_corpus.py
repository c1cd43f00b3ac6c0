"""The corpus operators on small tables that the tests build, odd rows included, against brute force."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from domus.llm import decontamination, hidden_markov, languages, lines, near_duplicates, packing, passages, quality, queries, toxicity
from domus.llm.preferences import format_preferences
from domus.llm.tokens import TextTokenizer
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def words(rng: random.Random, n: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: two languages, copies, near copies, an empty, a null and a wordless text, repeated rows."""
    rng = random.Random(4)
    rows = [(i, words(rng, 120, "abcdefghij" if i % 2 else "nopqrstuvw"), "xx" if i % 2 else "yy", "h1", 1) for i in range(60)]
    base = rows[7][1].split(" ")
    rows += [(100, rows[7][1], "xx", "h1", 1), (101, " ".join([*base[:60], "zzz", *base[61:]]), "xx", None, 1)]
    rows += [(102, "", None, "h2", 0), (103, None, "xx", "h2", None), (104, "!!! 12", "xx", "h2", 6), (105, words(rng, 9000), "xx", "h2", 1)]
    rows += [rows[3], rows[3]]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_languages(docs, empty):
    model = languages.fit_languages(docs, min_count=2)
    found = {r.doc_id: r for r in languages.identify_languages(docs.withColumn("Score", F.lit("clash")), model).collect()}
    assert all(found[i].lang_pred == ("xx" if i % 2 else "yy") for i in range(60))
    assert [found[i].lang_pred for i in (102, 103, 104)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found.values())
    assert languages.identify_languages(docs, languages.fit_languages(empty)).filter("lang_pred != 'und'").isEmpty()


def test_language_probabilities_sum_to_one(docs):
    model = languages.fit_languages(docs, min_count=2)
    width = model.child.shape[1]
    p = np.exp2(-model.bits.astype(float)).reshape(-1, width, len(model.languages))
    assert np.allclose(p[1:].sum(axis=1), 1, atol=1e-3)


@pytest.mark.parametrize("block", [8_000_000, 50])
def test_passages_of_a_benchmark(spark, docs, block):
    rng = random.Random(8)
    text = docs.filter("doc_id = 5").first().text.split(" ")
    items = [("a", " ".join(text[10:30]).upper()), ("b", "Nothing of that, " + words(rng, 20, "klm")), ("c", " ".join(text[50:53])), (None, None), ("d", "")]
    found = decontamination.judge(decontamination.find_passages(docs, spark.createDataFrame(items, "item_id string, text string"), max_block_chars=block))
    rows = {r.doc_id: r for r in found.collect()}
    assert (rows[5].n_hit, rows[5].items, rows[5].contaminated) == (23, ["a", "c"], True)
    assert (rows[103].n_words, rows[102].n_words, rows[104].n_words) == (0, 0, 1)
    assert found.count() == docs.count() and found.filter("contaminated").count() == 1


def test_tokens_equal_the_tokenizer():
    plain, cached = Tokenizer.from_file(TOKENIZER), TextTokenizer(open(TOKENIZER, encoding="utf-8").read(), max_words=50)
    rng = random.Random(2)
    bits = [" ", "  ", "\n", "\t", "'s", "don't", "a", "É", "9", "<|endoftext|>", "word", "日本", "\x85"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    for text, ids in zip(texts, cached.ids(texts)):
        assert np.frombuffer(ids, np.uint32).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_new_words_are_encoded_together(monkeypatch):
    cached, sent = TextTokenizer(open(TOKENIZER, encoding="utf-8").read()), []
    monkeypatch.setattr(cached, "_encode", lambda texts, encode=cached._encode: sent.extend(texts) or encode(texts))
    text = "first " + " ".join(f"w{i}," for i in range(1000)) + " tab\t <|endoftext|> last"
    ids = Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(cached.ids([text])[0], np.uint32).tolist() == ids
    assert len(sent) < 100


def test_packing_is_gapless_and_as_tight_as_its_bound(docs, empty):
    packed = packing.pack(packing.cut_into_pieces(docs, TOKENIZER), partition_rows=20).toPandas()
    assert len(packed[packed.piece == 0]) == docs.count() and packed.length.max() <= 2048
    ends = 0
    for _, group in packed.sort_values("offset").groupby("sequence_id"):
        ends = 0
        for row in group.itertuples():
            assert row.offset == ends
            ends += row.length
        assert ends <= 2048
    assert packed.sequence_id.nunique() <= packing.lower_bound(np.bincount(packed.length, minlength=2049)) + 1
    assert packing.pack(packing.cut_into_pieces(empty, TOKENIZER)).isEmpty()


def test_large_buckets_lose_no_link_between_classes(spark, monkeypatch):
    # made-up texts: chains in which each text changes a few words of the one before
    monkeypatch.setattr(near_duplicates, "_SMALL_BUCKET", 2)
    rng, texts = random.Random(7), []
    for _ in range(4):
        chain = words(rng, 120).split()
        for _ in range(12):
            texts.append(" ".join(chain))
            chain[rng.randrange(120)] = words(rng, 1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rarity = near_duplicates.word_rarity(docs)
    weighted = [near_duplicates.weighted_shingles(near_duplicates.lower_words(t), rarity) for t in texts]
    want = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if near_duplicates.weighted_jaccard(weighted[a], weighted[b]) >= 0.8:
                want = [min(want[a], want[b]) if c in (want[a], want[b]) else c for c in want]
    found = near_duplicates.near_duplicate_classes(docs, rounds=1).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == dict(enumerate(want))


def test_a_crowd_of_similar_texts_is_not_expanded_into_pairs(spark, monkeypatch):
    # made-up texts: each changes three words of the same one, so most are just too different to be linked
    rng, texts = random.Random(5), []
    common = words(rng, 120).split()
    for _ in range(80):
        text = list(common)
        for at in rng.sample(range(120), 3):
            text[at] = words(rng, 1)
        texts.append(" ".join(text))
    rows, write = [], near_duplicates.stage

    def counted(df, job="staged"):
        rows.append(write(df, job).count())
        return write(df, job)

    monkeypatch.setattr(near_duplicates, "stage", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = near_duplicates.near_duplicate_classes(docs)
    assert found.count() == 80 and max(rows) <= 80 * near_duplicates.BANDS


@pytest.mark.parametrize("chars", [4_000_000, 20_000])
def test_blocks_of_a_large_bucket_all_meet(spark, monkeypatch, chars):
    # made-up texts: sixteen chains of one origin, in which each text changes a word of the one before
    monkeypatch.setattr(near_duplicates, "_BLOCK_CHARS", chars)
    rng, texts = random.Random(3), []
    common = words(rng, 100).split()
    for _ in range(16):
        chain = list(common)
        for at in rng.sample(range(100), 4):
            chain[at] = words(rng, 1)
        for _ in range(3):
            texts.append(" ".join(chain))
            chain[rng.randrange(100)] = words(rng, 1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rarity = near_duplicates.word_rarity(docs)
    weighted = [near_duplicates.weighted_shingles(near_duplicates.lower_words(t), rarity) for t in texts]
    want = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if near_duplicates.weighted_jaccard(weighted[a], weighted[b]) >= 0.8:
                want = [min(want[a], want[b]) if c in (want[a], want[b]) else c for c in want]
    found = near_duplicates.near_duplicate_classes(docs, rounds=1).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == dict(enumerate(want))


def test_near_duplicates(docs, empty):
    found = near_duplicates.near_duplicate_classes(docs)
    classes = {r.doc_id: r.class_id for r in found.collect()}
    assert classes[100] == classes[101] == classes[7] == 7
    assert all(c == i for i, c in classes.items() if i not in (100, 101)) and found.count() == docs.count()
    assert near_duplicates.near_duplicate_classes(empty).isEmpty()


def test_passages_against_every_window(docs, empty):
    texts = [(r.text or "").encode() for r in docs.collect()]
    seen: dict[bytes, int] = {}
    for text in texts:
        for i in range(len(text) - 399):
            seen[text[i : i + 400]] = seen.get(text[i : i + 400], 0) + 1
    want = []
    for text in texts:
        gone = {j for i in range(len(text) - 399) if seen[text[i : i + 400]] > 1 for j in range(i, i + 400)}
        want.append((len(text), len(gone), hashlib.sha256(bytes(b for j, b in enumerate(text) if j not in gone)).hexdigest()))
    got = passages.remove_repeated_passages(docs).select("n_bytes", "n_removed", F.sha2("kept", 256)).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert passages.remove_repeated_passages(empty).isEmpty()


def test_repeated_lines(spark, empty):
    rng = random.Random(6)
    one, other = words(rng, 15), words(rng, 15)
    rows = [(1, f"{one}\nshort\n{other}"), (2, f"short\n{one[:20]}X{one[21:]}"), (3, f"{one[:9]}{one[10:]}\n{words(rng, 15)}"), (4, None), (5, f"{other}\n{other}"), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {(r.doc_id, r.at) for r in lines.repeated_lines(docs).collect()}
    assert found == {(2, 0), (2, 1), (3, 0), (5, 0), (5, 1)}
    rest = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()}
    assert rest[1] == rows[0][1] and rest[2] == "" and rest[4] is None and rest[5] == ""
    left = {r.doc_id: r._gone for r in lines.drop_repeated_lines(docs.withColumn("_gone", F.lit(7)), least_left=0.3).collect()}
    assert left == dict.fromkeys([1, 3, 4, 6], 7)
    assert lines.repeated_lines(empty).isEmpty()


def test_short_lines_repeat_by_exact_copies(spark):
    rows = [(1, "All rights reserved.\n\nPage 1"), (2, "Page 2\n\nAll rights reserved."), (3, "All rights reserved!\nPage 1")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {(r.doc_id, r.at) for r in lines.repeated_lines(docs).collect()} == {(2, 2), (3, 1)}
    rest = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()}
    assert rest == {1: rows[0][1], 2: "Page 2\n", 3: "All rights reserved!"}


def test_every_member_of_a_line_class_is_listed(spark, tmp_path):
    rng = random.Random(7)
    long = words(rng, 15)
    rows = [(1, f"{long}\nHome"), (2, f"alone\n{long[:20]}X{long[21:]}"), (3, "nothing shared"), (4, None), (5, "Home\nHome"), (6, "twice"), (6, "twice")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.lines for r in queries.repeated_document_lines(spark, str(tmp_path)).collect()}
    places = {i: [(x.at, x.n_links, x.first_doc, x.first_at) for x in listed] for i, listed in found.items()}
    assert places == {1: [(0, 1, 1, 0), (1, 0, 1, 1)], 2: [(1, 1, 1, 0)], 3: [], 4: [], 5: [(0, 0, 1, 1), (1, 0, 1, 1)], 6: []}
    assert found[1][0].class_id == found[2][0].class_id != found[1][1].class_id == found[5][0].class_id


def test_quality_counts(spark, empty):
    phrase = "one two three four five six seven eight"
    text = f"{phrase} nine\n{phrase} ten # $\n \nx\nx"
    rows = [(1, text, "h"), (2, None, "h"), (3, "", None), (4, " \t\n", "h"), (5, " ".join(map(str, range(30))), None)]
    got = {r.doc_id: r for r in quality.apply_quality_rules(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    r = got[1]
    assert (r.n_words, r.n_repeat_words, r.n_symbols, r.n_dup_lines, r.base_failed, r.kept) == (22, 16, 2, 1, True, False)
    assert r.word_chars == len("".join(text.split()))
    assert [got[i].n_words for i in (2, 3, 4)] == [0, 0, 0] and got[5].kept
    assert quality.apply_quality_rules(empty).isEmpty()


def test_toxicity_on_held_out_texts(spark, empty):
    """Invented insults stand for toxic language."""
    rng = random.Random(5)
    rows = []
    for i in range(600):
        text = words(rng, 60, "abcdef").split(" ")
        for _ in range(i % 3 * 4):
            text[rng.randrange(60)] = rng.choice(["gribbler", "snorkwit", "plonkhead"])
        rows.append((i, " ".join(text), int(i % 3 > 0)))
    data = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_severity(data.filter("doc_id < 400"))
    found = toxicity.score_toxicity(data.filter("doc_id >= 400").withColumnRenamed("toxic", "label"), model).toPandas()
    assert (found.toxic == (found.label > 0)).mean() > 0.97
    assert found[found.doc_id % 3 == 2].severity.mean() > found[found.doc_id % 3 == 1].severity.mean() + 0.2
    labels = spark.createDataFrame([(i, i % 2) for i in range(900)] + [(None, 1), (5, None)], "doc_id bigint, toxic int")
    sample = toxicity.labelled_sample(data.drop("toxic"), labels, max_documents=300).collect()
    assert 120 < len(sample) < 280 and {(r.text, r.toxic) for r in sample} <= {(text, i % 2) for i, text, _ in rows}
    assert toxicity.labelled_sample(empty, labels).isEmpty()
    nothing = toxicity.fit_severity(empty.withColumn("toxic", F.lit(1)))
    assert toxicity.score_toxicity(data, nothing).filter("toxic").isEmpty()


def test_forward_recursion_against_all_paths():
    rng = np.random.default_rng(1)
    norm = lambda x, axis: x / x.sum(axis=axis, keepdims=True)
    model = hidden_markov.HiddenMarkov(norm(rng.random(2), 0), norm(rng.random((2, 2)), 1), norm(rng.random((5, 2)), 0))
    texts = [np.array(t, np.int32) for t in ([1, 3, 0], [0], [4, 4, 2, 1, 0])]
    for text, got in zip(texts, model.forward(texts)):
        total = 0.0
        for path in np.ndindex(*[2] * len(text)):
            p = model.start[path[0]] * model.emission[text[0], path[0]]
            for t in range(1, len(text)):
                p *= model.transition[path[t - 1], path[t]] * model.emission[text[t], path[t]]
            total += p
        assert np.isclose(got, np.log(total))


@pytest.mark.parametrize("held", [None, 100])
def test_expected_counts_of_long_texts(monkeypatch, held):
    if held:
        monkeypatch.setattr(hidden_markov, "_SYMBOLS", held)
    rng = np.random.default_rng(2)
    norm = lambda x, axis: x / x.sum(axis=axis, keepdims=True)
    model = hidden_markov.HiddenMarkov(norm(rng.random(2), 0), norm(rng.random((2, 2)), 1), norm(rng.random((5, 2)), 0))
    texts = [rng.integers(0, 5, n).astype(np.int32) for n in (600, 1, 257, 30, 600)]
    emission = model.emission * 5  # cancels out, and keeps products of many from vanishing
    start, moves, emitted = np.zeros(2), np.zeros((2, 2)), np.zeros((5, 2))
    for text in texts:
        before, after = [model.start * emission[text[0]]], [np.ones(2)]
        for x in text[1:]:
            before.append(before[-1] @ model.transition * emission[x])
        for x in text[:0:-1]:
            after.insert(0, model.transition @ (emission[x] * after[0]))
        whole = before[-1].sum()
        start += before[0] * after[0] / whole
        for t, x in enumerate(text):
            emitted[x] += before[t] * after[t] / whole
            if t:
                moves += np.outer(before[t - 1], emission[x] * after[t]) * model.transition / whole
    got = np.zeros(2 + 4 + 10)
    model.forward(texts, got)
    assert np.allclose(got, np.concatenate([start, moves.ravel(), emitted.ravel()]))


def test_text_likelihoods(docs, empty):
    scored = hidden_markov.score_texts(docs, F.col("doc_id") % 5 != 0, most_steps=4).toPandas()
    assert len(scored) == docs.count() and (scored.score < 0).all() and (scored.base_score < 0).all()
    assert scored[scored.doc_id.isin([102, 103])].n_tokens.tolist() == [1, 1]
    assert hidden_markov.score_texts(empty, F.lit(True)).isEmpty()


def test_every_training_step_reads_all_texts(spark, monkeypatch):
    read, improve = [], hidden_markov._improve
    monkeypatch.setattr(hidden_markov, "_improve", lambda model, rows, prior: read.append(rows.count()) or improve(model, rows, prior))
    texts = spark.range(6000).select("id", F.concat_ws(" ", F.lit("word"), F.col("id") % 7).alias("text"))
    hidden_markov.score_texts(texts, F.col("id") % 6 != 0, most_steps=3, least_gain=0.0)
    assert read == [5000] * 3


def test_preferences(spark):
    """Made-up chat turns."""
    schema = "conv_id bigint, turn int, role string, text string"
    shared = [(1, 0, "user", "hi"), (2, 0, "user", "same"), (3, 0, "user", None)]
    chosen = spark.createDataFrame([*shared, (1, 1, "assistant", "good"), (3, 1, "assistant", "x")], schema)
    rejected = spark.createDataFrame([*shared, (1, 1, "assistant", "bad"), (1, 2, "user", "why")], schema)
    found = {r.conv_id: r for r in format_preferences(chosen, rejected).collect()}
    assert set(found) == {1, 3}
    r = found[1]
    assert (r.prompt_turns, r.prompt) == (1, "<|im_start|>user\nhi<|im_end|>\n")
    assert [r.chosen[s.start : s.start + s.length] for s in r.chosen_spans] == ["good<|im_end|>\n"]
    assert [r.rejected[s.start : s.start + s.length] for s in r.rejected_spans] == ["bad<|im_end|>\n"]
    assert found[3].rejected == "" and found[3].rejected_spans == []


def test_pipeline_keeps_one_of_each(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, docs.filter("doc_id = 9").first().text)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rng = random.Random(9)
    lines_of = [words(rng, 15) for _ in range(10)]
    copied = [(200, "\n".join(lines_of)), (201, "\n".join([*lines_of[:9], words(rng, 15)]))]  # nine of ten lines are copies
    spark.createDataFrame([(i, t, "xx", "h1", 1) for i, t in copied], SCHEMA).write.mode("append").parquet(f"{tmp_path}/documents.parquet")
    kept = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "piece").collect()
    assert {r.doc_id for r in kept} == {*range(60), 105, 200} - {9}
    assert len(kept) == len(set(kept))  # a row that occurs three times is packed once
