"""Corpus operators against brute-force versions, on small made-up texts with odd rows among them."""

import hashlib
import itertools
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from fareway.llm import chat_tree, sentencepiece_codec
from fareway.llm.benchmark_index import find_contamination
from fareway.llm.jaccard_join import link_similar, pairs_apart, parity_bitmap
from fareway.llm.jobs import conversation_digests, tokenizer_file
from fareway.llm.language_id import identify_languages, train_filter
from fareway.llm.licenses import find_licenses
from fareway.llm.quality_rules import measure_quality
from fareway.llm.sentencepiece_codec import PieceCodec, decode_pieces, encode_documents
from fareway.llm.sharding import shard_documents
from fareway.llm.substring_dedup import remove_repeated_passages
from fareway.llm.token_counts import TokenCounter, count_tokens

RANDOM = random.Random(7)
VOCABULARY = ["".join(RANDOM.choices("aeilnorst", k=RANDOM.randint(1, 9))) for _ in range(400)]
SCHEMA = "doc_id long, text string, doc string, content string, node string"  # names that the operators use too


def words(n: int) -> list[str]:
    return RANDOM.choices(VOCABULARY, k=n)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    passage, base = words(70), words(90)
    edited = [*base[:40], "edited", *base[41:]]
    return [None, "", " \n\t", "x", " ".join(passage), " ".join([*words(30), *passage, *words(20)]),
            " ".join([*words(5), *passage[10:], *words(5)]), " ".join(base), " ".join(base), " ".join(edited),
            "Released under the MIT License. MIT licence? GNU general-public LICENSE, mit license", "a b c", "A  b c",
            " ".join(words(3000)), "é ß 你好 🙂 <|endoftext|> it's\x1f 42", *(" ".join(words(n)) for n in range(1, 40))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "a", "b", "c") for i, t in enumerate(texts)], SCHEMA)


def test_passages_are_cut_as_window_by_window(docs, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        split = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(split[a:a + 50]) for a in range(len(split) - 49)]
        cut = {p for a, w in enumerate(windows) if w in seen for p in range(a, a + 50)}
        seen |= set(windows)
        expected[i] = (len(split), len(cut), [w for p, w in enumerate(split) if p not in cut])
    found = {r.doc_id: (r.n_words, r.n_removed, re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
             for r in remove_repeated_passages(docs).collect()}
    assert found == expected and sum(x[1] > 0 for x in expected.values()) == 3


def test_similar_texts_are_grouped_as_pair_by_pair(docs, texts):
    sets = {}
    for i, text in enumerate(texts):
        split = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(split[a:a + 4]) for a in range(max(len(split) - 3, 1))} if split else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in range(i):
                if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) > 0:
                    group[i] = group[j] = min(group[i], group[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}
    assert group[8] == group[9] == 7


def test_near_copies_are_linked_whatever_their_keys(spark):
    one, two, three = ([f"{name}{i}" for i in range(90)] for name in "abc")
    rows = [(None, one), (5, [*one, "end"]), (None, two), (None, [*two, "end"]), (6, [*two, "last"]),
            (7, three), (7, words(90)), (7, words(80)), (8, [*three, "end"])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")
    found = Counter((r.doc_id, r.component_id) for r in link_similar(docs).collect())
    assert found == {(None, 5): 1, (5, 5): 1, (None, 6): 2, (6, 6): 1, (7, 7): 3, (8, 7): 1}


def test_many_near_copies_and_a_shared_passage_are_grouped_as_pair_by_pair(spark):
    # Made-up texts: copies with a few words changed each, unlike texts around one passage, and short ones.
    base, passage, texts = words(120), words(60), []
    for n in range(70):
        copy = list(base)
        for _ in range(n % 5):
            copy[RANDOM.randrange(len(copy))] = "changed"
        texts += [copy, [*words(20), *passage, *words(n % 9)], words(3) + base[:n % 8 + 4]]
    sets = [{tuple(t[a:a + 4]) for a in range(max(len(t) - 3, 1))} for t in texts]
    group = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j in range(i):
            if group[i] != group[j] and 100 * len(one & sets[j]) >= 85 * len(one | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = link_similar(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group))


def test_unlike_sets_of_one_list_form_no_pairs(spark):
    sets = [np.array([RANDOM.getrandbits(64) for _ in range(RANDOM.randint(80, 100))], np.uint64) for _ in range(150)]
    sets.append(sets[0][:-1])
    rows = [(i, len(s), parity_bitmap(s).tolist()) for i, s in enumerate(sets)]
    sizes = spark.createDataFrame(rows, "node long, size long, bits array<long>")
    lists = spark.createDataFrame([(1, 0, i, n, i) for i, n, _ in rows], "sign long, head long, node long, size long, component long")
    assert [tuple(r) for r in pairs_apart(lists, sizes, 85).collect()] == [(0, 150)]


def test_license_phrases_stand_where_they_are_found(docs):
    found = {r.doc_id: r for r in find_licenses(docs).collect()}
    named = found[10]
    assert (named.n_words, named.n_base, named.first_word, named.last_word) == (13, 3, 3, 11)
    assert named.base_labels == "gpl,mit" and named.score == 1.0
    assert found[0].n_words == found[1].n_words == 0 and found[0].labels == "" and found[0].first_word is None


def test_a_quoted_notice_with_a_word_left_out_is_found(spark):
    text = "x y Redistribution and use in source and binary forms with or modification are permitted provided that the" \
           " following conditions are met"
    row = find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.labels == "bsd" and row.n_base == 0 and 0.6 <= row.score < 1


@pytest.mark.parametrize(("name", "label"), [
    ("GNU General Public License", "gpl"), ("GNU Lesser General Public License", "lgpl"), ("GNU Affero General Public License", "agpl"),
    ("Attribution", "cc-by"), ("Attribution-NonCommercial", "cc-by-nc"), ("Attribution-NonCommercial-NoDerivatives", "cc-by-nc-nd")])
def test_variants_of_a_license_have_labels_of_their_own(spark, name, label):
    notice = (f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published "
              "by the Free Software Foundation" if "GNU" in name else
              f"This work is licensed under a Creative Commons {name} 4.0 International License")
    other = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
    row = find_licenses(spark.createDataFrame([(1, f"{notice}. {other}")], "doc_id long, text string")).first()
    assert row.labels == f"{label},mpl" and len({s.label for s in row.spans}) == 2


def test_a_new_shard_only_takes_rows(docs):
    rows = shard_documents(docs.union(docs.limit(3)), [1.0, 2.0, 1.0]).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 3)
    assert len(rows) == docs.count() + 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_quality_measures_and_verdict(spark, texts):
    prose = " ".join(RANDOM.choices(["the", "of", "and", "to", "a", "in", *VOCABULARY[:14]], k=300))
    noisy = " ".join(w + "%%%" for w in prose.split())
    docs = spark.createDataFrame(list(enumerate([*texts, prose, noisy, "one two three one two three\n\na\na"])),
                                 "doc_id long, text string")
    rows = {r.doc_id: r for r in measure_quality(docs).collect()}
    for i, text in docs.collect():
        split = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(split[a:a + 3]) for a in range(len(split) - 2)]
        times = Counter(windows)
        repeated = len({p for a, w in enumerate(windows) if times[w] > 1 for p in range(a, a + 3)})
        assert (rows[i].n_words, rows[i].n_repeat_words) == (len(split), repeated)
    assert rows[len(texts)].kept and not rows[len(texts) + 1].kept and not rows[0].kept
    assert rows[len(texts) + 2].n_dup_lines == 1


def test_prose_in_a_language_without_a_reference_is_kept(spark):
    # Made-up prose of Russian words.
    prose = " ".join(RANDOM.choices("и в не на что дорога город автобус утром вечером люди ехали долго домой река".split(), k=400))
    distinct = " ".join(f"{w}{chr(1072 + i % 32)}{chr(1072 + i // 32 % 32)}" for i, w in enumerate(prose.split()))
    noisy = " ".join(w + "%%%" for w in distinct.split())
    rows = [("ru", distinct), ("ru-RU", distinct), ("ru", noisy), ("en", distinct), ("en-GB", distinct), ("und", distinct), (None, distinct)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert [r.kept for r in measure_quality(docs).collect()] == [True, True, False, False, False, False, False]


def test_benchmark_words_are_hit_as_by_scanning(spark, docs, texts):
    item = texts[5].split()
    items = [(1, " ".join(item[3:20])), (2, "A-B c"), (3, None), (4, ""), (5, " ".join(item[33:60]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = {}
    for i, text in items:
        split = re.findall(pattern, (text or "").lower())
        for a in range(max(len(split) - 12, 1) if split else 0):
            windows.setdefault(tuple(split[a:a + 13]), set()).add(str(i))
    for row in find_contamination(docs, benchmark).collect():
        split = re.findall(pattern, (texts[row.doc_id] or "").lower())
        hit, found = set(), set()
        for size in {len(w) for w in windows}:
            for a in range(len(split) - size + 1):
                if tuple(split[a:a + size]) in windows:
                    hit |= set(range(a, a + size))
                    found |= windows[tuple(split[a:a + size])]
        assert (row.n_words, row.n_hit, row["items"]) == (len(split), len(hit), sorted(found))


def test_short_benchmark_items_are_found_deep_in_a_text(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "w40 w41 w42 w43 w44"), (2, "w97 w98 w99"), (3, "w3 w5")], "item_id long, text string")
    row = find_contamination(docs, benchmark).first()
    assert (row.n_hit, row["items"], row.contaminated) == (8, ["1", "2"], True)


def test_held_out_languages_are_told_apart(spark):
    def text(letters):
        return " ".join("".join(RANDOM.choices(letters, k=5)) for _ in range(60))
    rows = [(i, text("aeimnst") if i % 2 else text("oukrdlg"), "ab"[i % 2]) for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "12 !", "a"), (902, "é", None)],
                                 "doc_id long, text string, lang string")
    found = identify_languages(docs.drop("lang"), train_filter(docs.where("doc_id < 100"))).collect()
    assert all(r.lang_pred == "ab"[r.doc_id % 2] for r in found if 100 <= r.doc_id < 200)
    assert {r.doc_id: r.lang_pred for r in found if r.doc_id in (900, 901)} == {900: "und", 901: "und"}
    assert identify_languages(docs, train_filter(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_pieces_and_token_counts_equal_the_libraries(docs, texts):
    codec, file = PieceCodec(tokenizer_file("piece_bpe_32k.model")), tokenizer_file("word_bpe_49k.json")
    library = TokenCounter(file).library
    odd = ["".join(RANDOM.choices("ab'st <|>\n éΣ1²你́_-", k=60)) for _ in range(200)]
    for text in [*filter(None, texts), *odd]:
        assert codec.encode(text) == codec.model.encode(text)
        assert codec.decode(codec.encode(text)) == text
    for row in count_tokens(docs, file, chunk_chars=50).collect():
        assert row.n_tokens == len(library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids)
    assert {r.n_pieces for r in encode_documents(docs, tokenizer_file("piece_bpe_32k.model")).where("doc_id < 2").collect()} == {0}


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_unigram_pieces_equal_the_librarys(texts, tmp_path, byte_fallback):
    def train(kind: str, size: int) -> str:
        sentencepiece.SentencePieceTrainer.train(
            sentence_iterator=(" ".join(words(12)) for _ in range(500)), model_prefix=f"{tmp_path}/{kind}", model_type=kind,
            vocab_size=size, hard_vocab_limit=False, byte_fallback=byte_fallback, user_defined_symbols=["eai", "é l"], minloglevel=2)
        return f"{tmp_path}/{kind}.model"

    codec = PieceCodec(train("unigram", 500))
    for text in [*filter(None, texts), *("".join(RANDOM.choices("aeilnorst é你", k=300)) for _ in range(100))]:
        assert codec.encode(text) == codec.model.encode(text)
    with pytest.raises(ValueError):
        PieceCodec(train("char", 300))


def test_turns_with_any_marks_are_read_back():
    # Made-up roles and texts of nothing but the template's own marks.
    marked = ["".join(x) for n in range(5) for x in itertools.product("<|>\\", repeat=n)]
    for i, one in enumerate(marked):
        turns = [(one, marked[-i]), (marked[i // 2], one)]
        text = "".join(chat_tree.role_mark(role) + chat_tree.escape(t) + chat_tree.END for role, t in turns)
        assert [(chat_tree.unescape(r), chat_tree.unescape(t)) for r, t in chat_tree.TURN.findall(text)] == turns


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_conversations_survive_formatting(spark):
    # Made-up turns that imitate the template's own marks.
    turns = [(1, 0, "user", "a<|end|>\\"), (1, 1, "assistant", "<|user|>b"), (2, 0, "user", "a<|end|>\\"), (2, 1, "assistant", None),
             (3, None, None, None), (None, 0, "assistant", "|>")]
    messages = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in conversation_digests(messages).collect()}
    digest = hashlib.sha256("user\na<|end|>\\\nassistant\n<|user|>b\n".encode()).hexdigest()
    assert rows[1].turns_sha256 == digest and rows[1].loss_chars == 9 and set(rows) == {1, 2, 3, None}
    file = tokenizer_file("byte_bpe_50k.json")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        packed = chat_tree.format_conversations(messages.where("conv_id < 3"), file).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert [len(p.turns) for p in packed] == [3]  # the shared turn stands once
    for sequence in packed:
        for turn in sequence.turns:
            assert sequence.position_ids[turn.start] == sum(a.end - a.start for a in turn.ancestors)


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    for result in (remove_repeated_passages(none), link_similar(none), find_licenses(none), measure_quality(none),
                   shard_documents(none, [1.0]), find_contamination(none, none.withColumnRenamed("doc_id", "item_id"))):
        assert result.count() == 0


def test_bitmaps_never_drop_similar_sets():
    for _ in range(300):
        shared, ours, theirs = (np.array([RANDOM.getrandbits(64) for _ in range(RANDOM.randint(0, 900))], np.uint64) for _ in range(3))
        one, other = (parity_bitmap(np.concatenate([shared, own])) for own in (ours, theirs))
        assert sum(int(x).bit_count() for x in (one ^ other).view(np.uint64)) <= len(ours) + len(theirs)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_pieces_of_odd_rows_equal_the_librarys(spark):
    file = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    texts = [None, "", " ", "a", "日本語のテキスト", "x" * 59 + "é", "ab" * 5000, "end\n\n  of line\t", "\u0000\U0001F600", "same", "same"]
    rows = encode_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), file).orderBy("doc_id").collect()
    assert [r.piece_ids for r in rows] == [None if t is None else library.encode(t) for t in texts]
    none = encode_documents(spark.createDataFrame([], "doc_id long, text string"), file)
    assert none.collect() == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_texts_are_encoded_once_where_their_ids_are_also_decoded(docs):
    file = tokenizer_file("piece_bpe_32k.model")
    both = encode_documents(docs, file).withColumn("again", decode_pieces(F.col("piece_ids"), file))
    plan = both._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"encode\(text#\d+\)", plan)) == 1
    assert both.where("not again <=> text").count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_new_stretches_of_text_take_little_memory():
    codec = PieceCodec(tokenizer_file("piece_bpe_32k.model"))
    codec.encode("warm up")
    made_up = [" ".join("".join(RANDOM.choices("aeinrst", k=12)) for _ in range(200)) for _ in range(100)]
    tracemalloc.start()
    try:
        for text in made_up:
            codec.encode(text)
        used = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert used < 800 * 20_000


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_stretches_of_text_are_kept_once_they_come_again(monkeypatch):
    monkeypatch.setattr(PieceCodec, "MOST_STRETCHES", 100)
    codec = PieceCodec(tokenizer_file("piece_bpe_32k.model"))
    made_up = [" ".join("".join(RANDOM.choices("aeinrst", k=12)) for _ in range(40)) for _ in range(20)]
    assert codec.encode(made_up[0]) == codec.model.encode(made_up[0]) and not codec
    for text in [*made_up, *made_up, *(t for t in made_up for _ in range(3))]:
        assert codec.encode(text) == codec.model.encode(text)
        assert len(codec) <= 50 and len(codec.older) <= 50
    assert codec and codec.older


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_piece_ids_leave_the_worker_in_small_parts(monkeypatch):
    monkeypatch.setattr(sentencepiece_codec, "MOST_BYTES_OUT", 40)
    file = tokenizer_file("piece_bpe_32k.model")
    udfs = []
    monkeypatch.setattr(F, "arrow_udf", lambda kind: lambda f: udfs.append(f) or (lambda column: column))
    sentencepiece_codec.encode_pieces(F.lit("text"), file)
    texts = [None, "a b c", "", *["one two three four five six"] * 9, None]
    parts = list(udfs[0](iter([pa.array(texts), pa.array([], pa.string()), pa.array(["x"])])))
    codec = sentencepiece_codec.load_codec(file)
    assert [ids for part in parts for ids in part.to_pylist()] == [None if t is None else codec.encode(t) for t in [*texts, "x"]]
    assert len(parts) > 4 and max(len(part.values) for part in parts) < 20
