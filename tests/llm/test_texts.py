"""Operators on texts, against the tokenizer library, brute force and held-out rows.

All texts here are made up for the tests."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from shelfwatch.llm import language_id, line_quality, near_copies, packing, repeated_lines, source_mixing, token_counts, toxicity

SCHEMA = "doc_id long, text string, token_ids int, lang string"
ODD = [None, "", "   ", "\n\n", "one", "two  words", "a　 b\xa0 c", "it's <|endoftext|> here", "Été ß 日本語", "long " * 30_000, "x" * 40_000, "two  words"]


def frame(spark, texts, langs=None):
    return spark.createDataFrame([(k, t, None, langs[k] if langs else None) for k, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def prose():
    """Invented words of two made-up languages, and lines of them."""
    pick = random.Random(1)
    words = {name: ["".join(pick.choice(parts) for _ in range(pick.randint(1, 3))) for _ in range(200)]
             for name, parts in (("aa", ["ka", "to", "mi", "re"]), ("bb", ["sch", "und", "ei", "org"]))}

    def text(name, count):
        return "\n".join(" ".join(pick.choice(words[name]) for _ in range(12)) + "." for _ in range(count))

    return text


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(spark):
    rows = {r.doc_id: r for r in token_counts.count_tokens(frame(spark, ODD), tokenizer("byte_bpe_50k.json")).collect()}
    own = token_counts.load_tokenizer(token_counts.read_definition(tokenizer("byte_bpe_50k.json")))
    for k, text in enumerate(ODD):
        assert rows[k].n_tokens == len(own.encode(text or "", add_special_tokens=False).ids)
        assert rows[k].n_bytes == len((text or "").encode())
    assert token_counts.count_tokens(frame(spark, []), tokenizer("byte_bpe_50k.json")).count() == 0


def test_packed_pieces_give_back_every_document(spark):
    rows = packing.pack_documents(frame(spark, ODD), tokenizer("word_bpe_49k.json")).collect()
    own = token_counts.load_tokenizer(token_counts.read_definition(tokenizer("word_bpe_49k.json")))
    for k, text in enumerate(ODD):
        pieces = sorted((r.start, bytes(r.token_ids)) for r in rows if r.doc_id == k)
        ids = own.encode(text or "", add_special_tokens=False).ids + [2]
        assert b"".join(p for _, p in pieces) == b"".join(i.to_bytes(4, "little") for i in ids)
    windows = {}
    for r in rows:
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length, r.window_tokens))
    for own in windows.values():
        at = 0
        for offset, length, _ in sorted(own):
            assert offset == at
            at += length
        assert at == own[0][2] <= 4096 and at & (at - 1) == 0


def test_short_documents_fill_windows_of_their_tier():
    sizes = [3000] * 4 + [1500] * 40 + [300] * 40 + [9000]
    pieces = [packing.Piece(k, 0, np.zeros(n, np.uint32), n) for k, n in enumerate(sizes)]
    windows, left = packing.fill_windows(pieces, 4096)
    found = [sum(len(p.ids) for p in w) for w in windows]
    assert sum(found) + sum(len(p.ids) for p in left) == sum(sizes)
    assert set(found) <= {4096, 2048, 1024, 512, 256} and found.count(2048) > 20
    assert all(len(w[0].ids) > size // 2 for w, size in zip(windows, found, strict=True) if size > 256)


def test_step_groups_cost_the_same_beside_a_very_long_text(spark):
    texts = ["long " * 600_000] + ["some short words " * 100] * 3000
    rows = packing.pack_documents(frame(spark, texts).coalesce(1), tokenizer("word_bpe_49k.json")).select("step_group", "length").collect()
    costs, tokens = {}, {}
    for r in rows:
        costs[r.step_group] = costs.get(r.step_group, 0) + r.length**2
        tokens[r.step_group] = tokens.get(r.step_group, 0) + r.length
    assert len(costs) > 5 and max(costs.values()) < 1.3 * min(costs.values()) and max(tokens.values()) < 1.1 * min(tokens.values())


def shingles(text, n):
    words = (text or "").lower().split()
    return {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def test_near_copies_equal_brute_force(spark, prose, monkeypatch):
    monkeypatch.setattr(near_copies, "CHUNK", 4)  # so that groups span several chunks
    base, pick = prose("aa", 6).split(" "), random.Random(2)
    texts = [*ODD, prose("aa", 5), prose("bb", 5)]
    for _ in range(25):
        changed = list(base)
        for _ in range(pick.randint(0, 3)):
            changed[pick.randrange(len(changed))] = f"w{pick.randrange(99)}"
        texts.append(" ".join(changed))
    sets = [shingles(t, 5) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    rows = near_copies.near_copy_groups(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {k: (len(s), root[k]) for k, s in enumerate(sets)}
    assert near_copies.near_copy_groups(frame(spark, [])).count() == 0


def test_histograms_part_long_texts_but_no_near_copies():
    random_sets = np.random.default_rng(5)
    sets, kin = [], []
    for size in [40, 500, 520, 1000, 2050, 4100, 9000, 20_000]:
        base = random_sets.integers(0, 2**64, size, dtype=np.uint64)
        fewer = base[: -(-size * 8 // 10)]  # just 80 % alike; some such pairs differ in their number of bins
        for own in (base, fewer):
            sets.append(own)
            kin.append(len(sets) - 1 - (own is fewer))
    size = np.array([len(s) for s in sets])
    bins = near_copies.histograms(np.concatenate(sets), np.repeat(np.arange(len(sets)), size), size)
    same = np.zeros(len(sets), np.int64)
    block = pa.RecordBatch.from_arrays([pa.array(x) for x in (same, same + 2, np.arange(len(sets)), size)] + [bins], ["block", "side", "id", "size", "histogram"])
    links = [r for b in near_copies.possible_links(80)(iter([block])) for r in b.to_pylist()]
    assert {r["a"]: r["b"] for r in links} == {a: b for a, b in enumerate(kin) if a != b}


def test_repeated_lines_go_up_to_one_word(spark):
    line = "one two three four five six seven eight nine ten"
    texts = [line, f"new words here\n{line.upper()}", line.replace("five", "5"), line.replace("two ", ""), f"{line} more", line.replace("five", "5").replace("six", "6"), "short line\nshort line", None, ""]
    rows = {r.doc_id: r for r in repeated_lines.drop_repeated_lines(frame(spark, texts)).collect()}
    assert [rows[k].removed_lines for k in range(len(texts))] == [0, 1, 1, 1, 1, 1, 1, 0, 0]
    assert rows[1].text == "new words here" and rows[6].text == "short line" and rows[7].text is None
    assert repeated_lines.drop_repeated_lines(frame(spark, [])).count() == 0


def test_short_lines_go_as_exact_repeats_only(spark):
    texts = ["one\n\ntwo words\n\n日本語の文", "One\n\ntwo  words\n\n日本語の文", "two other words\n\none", "\n\n"]
    rows = {r.doc_id: r for r in repeated_lines.drop_repeated_lines(frame(spark, texts)).collect()}
    assert [rows[k].text for k in range(4)] == [texts[0], "\n", "two other words\n", "\n\n"]
    docs = frame(spark, texts).selectExpr("doc_id", "text", "length(text) n_chars")
    left = corpus_pipeline.remove_repeated_lines(spark, docs, "").collect()
    assert {r.doc_id for r in left} == {0, 2, 3}  # of the copy only blank lines were left


def test_lines_without_spaces_are_compared_by_character(spark):
    line = "春の図書館で子供が本を読む"
    texts = [line, line.replace("春", "秋"), line.replace("本", ""), f"{line}。", line.replace("春", "秋").replace("本", "絵"), "短い文", "短い絵"]
    rows = {r.doc_id: r for r in repeated_lines.drop_repeated_lines(frame(spark, texts)).collect()}
    assert [rows[k].removed_lines for k in range(len(texts))] == [0, 1, 1, 1, 1, 0, 0]
    words = repeated_lines.words_or_characters(pa.array(["日本 ab語c,\nไทย", None, "x"]))
    assert [words.text(i) for i in range(len(words.starts))] == ["日", "本", "ab", "語", "c,", "ไ", "ท", "ย", "x"]
    assert words.rows.tolist() == [0] * 8 + [2]


def test_mixing_moves_a_shortage_to_siblings_first(spark):
    # leaves x/1 (small), x/2 and y/3: what x/1 can't use goes to x/2, not to y
    rows = [(k, "t" * 400, 0, "x1" if k < 2 else "x2" if k < 42 else "y3") for k in range(82)]
    docs = spark.createDataFrame(rows, SCHEMA)
    levels = [docs.lang.substr(1, 1), docs.lang]
    copies = {r.doc_id: r.copies for r in source_mixing.mix_sources(docs, levels, share=0.5, epochs=1).collect()}
    total = [sum(copies.get(k, 0) for k in span) for span in (range(2), range(2, 42), range(42, 82))]
    assert total[0] == 2 and total[1] in (18, 19) and total[2] in (20, 21)
    nulls = frame(spark, [None, "", "text"])
    assert source_mixing.mix_sources(nulls, [nulls.lang]).count() == 3
    empty = frame(spark, [])
    assert source_mixing.mix_sources(empty, [empty.lang]).count() == 0


def test_languages_are_told_apart(spark, prose):
    langs = ["aa", "bb"] * 60
    train = frame(spark, [prose(x, 3) for x in langs], langs)
    models = language_id.train_language_models(train)
    found = language_id.identify_languages(frame(spark, [prose("aa", 2), prose("bb", 2), None, "", "12 34 !"]), models)
    assert [r.lang_pred for r in found.orderBy("doc_id").collect()] == ["aa", "bb", "und", "und", "und"]
    untrained = language_id.train_language_models(frame(spark, []))
    assert {r.lang_pred for r in language_id.identify_languages(frame(spark, ODD), untrained).collect()} == {"und"}


def test_quality_of_held_out_texts(spark, prose):
    def junk():
        return prose("aa", 4).upper().replace(" ", "!! ")

    labels = [(k, k % 2) for k in range(160)]
    texts = frame(spark, [prose("aa", 4) if k % 2 else junk() for k in range(200)])
    field = line_quality.train_quality(texts, spark.createDataFrame(labels, "doc_id long, label int"))
    scores = {r.doc_id: r.score for r in line_quality.score_quality(texts, field).collect()}
    assert all((scores[k] >= 0.5) == bool(k % 2) for k in range(160, 200))
    assert all(0 <= r.score <= 1 for r in line_quality.score_quality(frame(spark, ODD), field).collect())


def test_toxic_words_are_found_behind_disguises(spark, prose):
    toxic = [k % 4 == 0 for k in range(240)]
    texts = [prose("aa", 4) + (" zorgblat and more" if t else " and more") for t in toxic]
    labels = spark.createDataFrame([(k, int(t)) for k, t in enumerate(toxic)], "doc_id long, label int")
    model = toxicity.train_toxicity(frame(spark, texts), labels)
    asked = ["a zorgblat", "a z0rgbl4t", "a z o r g b l a t", "a zoooorgblat", "a zorg-blat", prose("aa", 4), None, ""]
    scores = [r.score for r in toxicity.score_toxicity(frame(spark, asked), model).orderBy("doc_id").collect()]
    assert min(scores[:5]) > 0.7 and max(scores[5:]) < 0.3


def test_short_spaced_and_unspaced_toxic_words_are_found(spark, prose):
    bad = ["zug", "blödwort", "злослово", "今日悪語彙です"]  # made up for the test
    texts = [prose("aa", 4) + (f" {bad[k // 4 % 4]} and more" if k % 4 == 0 else " and more 今日良い天気です") for k in range(480)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(480)], "doc_id long, label int")
    model = toxicity.train_toxicity(frame(spark, texts), labels)
    asked = ["a zug", "it is b l ö d w o r t", "это з л о с л о в о", "彼は悪語彙だ", prose("aa", 4), "今日良い天気です"]
    scores = [r.score for r in toxicity.score_toxicity(frame(spark, asked), model).orderBy("doc_id").collect()]
    assert min(scores[:4]) > 0.7 and max(scores[4:]) < 0.3


def test_a_language_with_one_short_text_is_learned(spark, prose):
    langs = ["aa", "bb"] * 60 + ["cc"]
    train = frame(spark, [prose(x, 3) for x in langs[:-1]] + ["qwyx vulp fjon"], langs)  # no gram of the last occurs twice
    models = language_id.train_language_models(train, calibration_rows=6)
    assert set(models.models) == set(models.limits) == {"aa", "bb", "cc"}
    found = language_id.identify_languages(frame(spark, ["vulp qwyx", prose("aa", 2), prose("bb", 2)]), models)
    assert [r.lang_pred for r in found.orderBy("doc_id").collect()] == ["cc", "aa", "bb"]


def test_different_blocks_are_told_apart_by_their_full_marks(spark):
    """300 million pairs of blocks: marks of 2 x 12 bits take some for equal, full ones none."""
    rows = spark.range(25_000).selectExpr("explode(array(id * 2, id * 2 + 1)) as group", "id as token", "2L as rows", "10L as size")
    assert near_copies.different_blocks(rows, 80).count() == 25_000
    assert near_copies.different_blocks(rows, 80, bits=12).count() < 25_000
    twice = rows.unionByName(rows.withColumn("token", rows["token"] + 100_000))
    assert near_copies.different_blocks(twice, 80).count() == 25_000


def test_mixing_leaves_columns_of_any_name_alone(spark):
    rows = [(k, "some words", "aa", "s1", k * 7, "t", 5, 6) for k in range(50)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id long, times string, copies int, copy int")
    mixed = corpus_pipeline.mix_to_weights(spark, documents, "")
    assert mixed.columns == documents.columns
    assert {tuple(r) for r in mixed.collect()} == set(rows)


def test_disguised_last_letters_are_restored(spark):
    texts = spark.createDataFrame([("any", " ".join(["idiots", "idiot", "pass", "grass", "seven", "that"] * 50))], "class string, text string")
    model = toxicity.fit_models(texts)["any"]
    assert toxicity.plain_words([b"idi0+", b"pa$$", b"idiot!", b"that"], model) == ["idiot", "pass", "idiot", "that"]


def test_long_words_differ_in_their_last_letters():
    long = "abcdefghijklmnopqrstuvwxyz"
    one, other = toxicity.features_of([long + "a", long + "b"])
    assert (one[:-1] == other[:-1]).all() and one[-1] != other[-1]


def test_quality_learns_from_lines_far_down(spark):
    """Junk that starts after 300 good lines marks a text as bad."""
    good, junk = "A plain sentence with several ordinary words in it.", "$$$ >>> 0000 ### !!!"
    texts = [("\n".join([good] * 330 if k % 2 else [good] * 300 + [junk] * 300)) for k in range(30)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(30)], "doc_id long, label int")
    field = line_quality.train_quality(frame(spark, texts), labels)
    scores = {r.doc_id: r.score for r in line_quality.score_quality(frame(spark, texts), field).collect()}
    assert max(scores[k] for k in range(0, 30, 2)) < 0.3 < 0.7 < min(scores[k] for k in range(1, 30, 2))
