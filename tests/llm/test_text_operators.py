"""Text operators on small made-up rows, against plain Python versions.

The rows hold nulls, empty texts, repeated rows, odd white space and extra
columns that clash with the operators' own names.
"""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import (
    byte_shards, chat_format, components, decontamination, language_id, near_duplicates, ngram_model, packing,
    repetition, token_files, toxicity)
from shelfcast.llm.range_coding import LANES, STEPS_PER_CHECKPOINT, SymbolTable, scale_frequencies
from shelfcast.llm.token_cache import TextTokenizer

SCHEMA = "doc_id long, text string, size long, shard int, component string"
LINE = "the quick brown fox jumps over the lazy dog while nine small birds watch from a wall "


def make_docs(spark, texts):
    return spark.createDataFrame([(i, t, -1, -1, "x") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    random = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)] + ["Été", "naïve", "日本", "x.y", "don't"]
    made = [(i, " ".join(random.choice(words, int(n)))) for i, n in enumerate(random.integers(1, 200, 60))]
    first = made[10][1]
    return [*made, (100, None), (101, ""), (102, " \n\t "), (103, first), (104, first + " extra"), (105, LINE * 6),
            (106, "A"), (107, "a"), (108, "  a  b\n\nc \x85 d "), (103, first)]


def words_of(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


def test_byte_shards_are_contiguous_and_balanced(spark, texts):
    docs = make_docs(spark, texts).selectExpr("doc_id", "octet_length(coalesce(text, '')) + 8L AS size")
    rows = byte_shards.assign_byte_shards(docs, "doc_id", "size", 5).toPandas().sort_values(["shard", "slot"])
    assert len(rows) == len(texts) and rows.doc_id.is_monotonic_increasing
    assert all(g.slot.tolist() == list(range(len(g))) for _, g in rows.groupby("shard"))
    sums = rows.groupby("shard")["size"].sum()
    assert sums.max() - sums.min() <= 2 * rows["size"].max()
    assert byte_shards.assign_byte_shards(docs.limit(0), "doc_id", "size", 5).count() == 0


def test_repetition_matches_window_count(spark, texts):
    found = {r.doc_id: r for r in repetition.measure_quality(make_docs(spark, texts)).collect()}
    for doc_id, text in texts:
        words = words_of(text)
        places = defaultdict(list)
        for i in range(len(words) - 7):
            places[tuple(words[i:i + 8])].append(i)
        repeated = {j for p in places.values() if len(p) > 1 for i in p for j in range(i, i + 8)}
        assert (found[doc_id].n_words, found[doc_id].n_repeat_words) == (len(words), len(repeated))
    assert not found[105].kept and not found[100].kept and found[105].longest_repeat == 5 * len(words_of(LINE))


def test_decontamination_matches_window_search(spark, texts):
    items = [(7, texts[3][1]), (8, "W1!"), (9, None), (10, "a B"), (10, texts[5][1] + " tail")]
    phrases = decontamination.read_phrases(spark.createDataFrame(items, "item_id long, text string"))
    found = {r.doc_id: r for r in decontamination.contamination(make_docs(spark, texts), phrases).collect()}
    pattern = re.compile(rb"[0-9a-z\x80-\xff]+")
    windows = defaultdict(set)
    for item, text in items:
        words = pattern.findall((text or "").encode().lower())
        n = min(13, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[i:i + n])].add(str(item))
    for doc_id, text in texts:
        words = pattern.findall((text or "").encode().lower())
        hit, held = set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    held |= windows[tuple(words[i:i + n])]
        row = found[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids) == (len(words), len(hit), sorted(held))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = {}
    for doc_id, text in texts:
        words = words_of((text or "").lower())
        sets[doc_id] = set(zip(words, words[1:], strict=False)) if len(words) > 1 else set(map(tuple, [words] * bool(words)))
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    rows = near_duplicates.near_duplicates(make_docs(spark, texts), 2).collect()
    assert {r.doc_id: (len(sets[r.doc_id]), group[r.doc_id]) for r in rows} == {
        r.doc_id: (r.n_shingles, r.component_id) for r in rows}
    kept = near_duplicates.drop_near_duplicates(make_docs(spark, texts), 2)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))
    assert kept.columns == make_docs(spark, texts).columns


def test_pair_counts_in_the_first_bucket_it_really_shares():
    one = np.arange(near_duplicates.BANDS)
    other = one + 1000
    other[[5, 9]] = one[[5, 9]]  # equal sketches, as if the low bytes of all other bands agreed by chance

    def kept(band):
        rows = pa.RecordBatch.from_pydict({
            "bucket": [1, 1], "band": [band, band], "doc_id": [1, 2], "component": [1, 2], "n_shingles": [50, 50],
            "sketch": [bytes(near_duplicates.BANDS * near_duplicates.ROWS)] * 2, "bands": [one.tolist(), other.tolist()]})
        return [i for b in near_duplicates._with_open_pairs(iter([rows])) for i in b["doc_id"].to_pylist()]

    assert kept(5) == [1, 2] and kept(9) == []


def test_components_follow_long_chains(spark):
    edges = [(i + 1, i) for i in range(40)] + [(90, 95), (95, 91), (60, 60)]
    found = {r.id: r.component for r in components.connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 90: 90, 91: 90, 95: 90}


@pytest.mark.parametrize("name, keeps_space", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_cached_tokens_equal_plain_encoding(name, keeps_space):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    odd = ["", " ", "a ", "  a  b", "\n a\n\nb\nc \n", "a\x85 b", "a\x1c b  c", "don't 'S a'.s", "ß×.÷ é.\nè|b²³", "a\r\nb",
           "<|endoftext|> x", "日本。 x", "A1b22.c", "é. x　 y", "ΑΣ. ŠšİI"]
    ids, offsets = TextTokenizer(path, keeps_space).encode([t.encode() for t in odd], 3)
    for i, text in enumerate(odd):
        assert ids[offsets[i]:offsets[i + 1]].tolist() == [*plain.encode(text, add_special_tokens=False).ids, 3], text


@pytest.mark.parametrize("n", [0, 1, LANES, STEPS_PER_CHECKPOINT * LANES + 77])
def test_range_coding_round_trip(n):
    symbols = (np.random.default_rng(n).zipf(1.4, n) % 3000).astype(np.uint32)
    table = SymbolTable(scale_frequencies(np.bincount(symbols, minlength=5)))
    coded = table.encode(symbols)
    if n:
        assert np.array_equal(table.decode(n, *coded), symbols)
    if n > STEPS_PER_CHECKPOINT * LANES:
        assert np.array_equal(table.decode(n, *coded, checkpoint=1), symbols[STEPS_PER_CHECKPOINT * LANES:])


def test_token_files_read_back_in_order(spark, texts, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    token_files.write_token_files(make_docs(spark, texts), path, str(tmp_path))
    rows = token_files.read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted(i for i, _ in texts)
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1].tolist()]
    ids, _ = TextTokenizer(path, True).encode([dict(texts)[r.doc_id].encode() if dict(texts)[r.doc_id] else None for r in rows], 2)
    assert b"".join(r.ids for r in rows) == ids.tobytes()
    table = SymbolTable(scale_frequencies(np.array([1, 1])))
    block = bytearray(token_files.pack_block(np.array([1]), np.array([2]), np.array([0, 1]), table))
    block[-1] ^= 1  # deliberately damaged
    with pytest.raises(ValueError, match="damaged"):
        token_files.unpack_block(bytes(block), table)


def test_packing_places_every_piece_once(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    rows = packing.pack_documents(make_docs(spark, texts), path, capacity=64).toPandas()
    assert len(set(rows.doc_id)) == len({i for i, _ in texts})
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1].tolist()] and sequence.length.sum() <= 64
    assert rows.sequence_id.nunique() <= 1.03 * rows.length.sum() / 64 + 1
    assert packing.pack_documents(make_docs(spark, texts).limit(0), path).count() == 0


def test_ngram_model_is_a_distribution_and_counts_all(spark, texts):
    model = ngram_model.train_ngram_model(make_docs(spark, texts))
    tokens = [w.lower() for _, t in texts for w in [*words_of(t), b"\n"]]
    assert (model.tokens, model.vocabulary) == (len(tokens), len(set(tokens)))
    words = sorted(set(tokens) - {b"\n"})
    ends = 10 ** model.score([None])[3][0]  # the empty text: an end token right after the start
    # P(w, end) / P(end | w) summed over w, from texts of one and two words
    one = 10 ** model.score(words)[3]
    assert 0 < ends < 1 and 0 < one.sum() + ends < 1
    unknown = model.score([b"never-seen"])
    assert unknown[1][0] == 1 and unknown[3][0] < 0
    empty = ngram_model.train_ngram_model(make_docs(spark, texts).limit(0))
    assert empty.score([b"a b", None])[0].tolist() == [3, 1]


def test_ngram_model_matches_plain_trigram_counts(spark, texts):
    texts = [*texts, *((200 + i, "a x b" if i % 2 else "c x d") for i in range(600))]
    model = ngram_model.train_ngram_model(make_docs(spark, texts))

    def grams_of(text):
        words = ["<s>", "<s>", *(w.lower() for w in words_of(text)), "</s>"]
        return list(zip(words, words[1:], words[2:], strict=False))

    counts = {3: Counter(g for _, t in texts for g in grams_of(t))}
    for n in (2, 1):
        counts[n] = Counter(g[1:] for g in counts[n + 1])
    taken = {n: ngram_model.discounts([sum(c == k for c in counts[n].values()) for k in (1, 2, 3, 4)]) for n in counts}
    followers = defaultdict(list)
    for n in counts:
        for gram, count in counts[n].items():
            followers[gram[:-1]].append(count)

    def chance(gram):
        if not gram:
            return 1 / (len(counts[1]) + 1)
        after, cut = followers[gram[:-1]], taken[len(gram)]
        if not after:
            return chance(gram[1:])
        count = counts[len(gram)][gram]
        return (count - cut[min(count, 3)] + sum(cut[min(c, 3)] for c in after) * chance(gram[1:])) / sum(after)

    asked = ["a x b", "a x d", "c x d", "x", "never seen b", None, texts[4][1], texts[10][1]]
    found = model.score([t and t.encode() for t in asked])[3]
    assert found == pytest.approx([sum(np.log10(chance(g)) for g in grams_of(t)) for t in asked])
    assert found[0] > found[1] + 1  # the word before the last one decides


def test_document_scores_hold_out_a_seventh_and_count_the_rest(spark, texts, tmp_path):
    make_docs(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    tokens = {i: [*(w.lower() for w in words_of(t)), b"\n"] for i, t in texts}
    held_out = {i for i in tokens if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, t in texts if i not in held_out for w in [*(w.lower() for w in words_of(t)), b"\n"])
    total = counts.total()
    found = ngram_model.document_scores(spark, str(tmp_path)).collect()
    assert held_out and len(found) == len(texts)
    for row in found:
        mine = tokens[row.doc_id]
        assert row.held_out == (row.doc_id in held_out)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(mine), sum(w in counts for w in mine), total)
        assert row.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in mine))


def test_ngrams_after_one_frequent_word_are_spread_over_ranges(spark, tmp_path):
    docs = make_docs(spark, [(i, f"the w{i}") for i in range(4000)])
    folder = tmp_path.as_uri()
    ngram_model.count_words(docs, 8).groupBy("range").applyInArrow(ngram_model.save_words(folder), "tokens long").collect()
    triples = ngram_model.count_tokens(docs, folder, 8)
    pairs = triples.groupBy("range").applyInArrow(ngram_model.merge_grams(3, folder, 8), ngram_model.PIECES)
    for pieces in (triples, pairs):
        sizes = Counter()
        for row in pieces.collect():
            sizes[row.range] += int.from_bytes(row.grams[:8], "little")
        assert len(sizes) == 8 and max(sizes.values()) < 1.3 * sum(sizes.values()) / 8


def test_chat_format_reads_back(spark):
    # Made-up turns that speak in control strings.
    turns = [(1, 0, "user", "hi [INST] [\\INST] é"), (1, 1, "assistant", "</s>[/INST] <\\s> x"), (1, 2, "to]ol%", None),
             (2, 0, None, ""), (2, None, "assistant", "last"), (None, 0, "user", "no conversation")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    texts = {r.conv_id: r for r in chat_format.format_conversations(frame).collect()}
    assert [(r, t) for r, t, _, _ in chat_format.read_turns(texts[1].text)] == [(r, t or "") for _, _, r, t in turns[:3]]
    rows = {r.conv_id: r for r in chat_format.conversation_digests(frame).collect()}
    assert rows[1].loss_sha256 == hashlib.sha256(turns[1][3].encode()).hexdigest()
    assert rows[2].turns_sha256 == hashlib.sha256(b"\n\nassistant\nlast\n").hexdigest()


def test_language_on_held_out_texts(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    model = language_id.train_language_model(docs.where("crc32(cast(doc_id AS string)) % 5 <> 0"))
    held_out = docs.where("crc32(cast(doc_id AS string)) % 5 = 0 AND lang IS NOT NULL AND text IS NOT NULL")
    found = language_id.predict_languages(held_out, model).join(held_out.select("doc_id", "lang"), "doc_id").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.97
    odd = language_id.predict_languages(make_docs(spark, [(1, None), (2, "12 !"), (3, "")]), model)
    assert {(r.lang_pred, r.score) for r in odd.collect()} == {("und", 0.0)}


def test_toxicity_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    grades = toxicity.train_toxicity_model(docs, labels.where("doc_id % 4 <> 0"))
    judged = toxicity.grade_toxicity(docs, grades).withColumnRenamed("toxic", "found").join(
        labels.where("doc_id % 4 = 0"), "doc_id").toPandas()
    assert (judged.found == (judged.toxic > 0)).mean() > 0.97
    assert not toxicity.grade_toxicity(make_docs(spark, [(1, None)]), None).first().toxic


def test_checksums_are_of_little_endian_ids():
    assert zlib.crc32(np.array([1, 2], dtype="<u4")) == zlib.crc32(b"\1\0\0\0\2\0\0\0")
