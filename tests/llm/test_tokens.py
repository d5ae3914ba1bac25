import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from samples import ODD_TEXTS, odd_documents
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopflow.llm.packing import difference, fill_windows, pack_documents
from shopflow.llm.token_counts import PieceCounter, WordPieceCounts, count_tokens
from shopflow.llm.token_records import frame, full_path, read_token_records, record_digests, unframe, write_token_records

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ENCODER = Tokenizer.from_file(FILE)


def ids_of(text, end):
    return [*ENCODER.encode(text or "", add_special_tokens=False).ids, end]


def packed_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def test_records_round_trip_in_order(spark, tmp_path):
    docs = odd_documents(spark)
    index = write_token_records(docs, str(tmp_path), FILE, end_id=1)
    rows = sorted(read_token_records(index.orderBy(F.rand(1))).collect(), key=lambda r: r.start)
    keys = [(r.doc_id is not None, r.doc_id or 0) for r in rows]
    assert keys == sorted(keys)
    start = 0
    for r in rows:
        assert r.start == start
        start += len(r.ids) // 4
    found = sorted((repr(r.doc_id), bytes(r.ids)) for r in rows)
    assert found == sorted((repr(r.doc_id), packed_bytes(ids_of(r.text, 1))) for r in docs.collect())
    digests = {(r.start, r.n_tokens, r.ids_crc32) for r in record_digests(index).collect()}
    assert digests == {(r.start, len(r.ids) // 4, zlib.crc32(r.ids)) for r in rows}


def test_empty_table_gives_an_empty_index(spark, tmp_path):
    assert record_digests(write_token_records(odd_documents(spark).limit(0), str(tmp_path), FILE, 1)).count() == 0


def test_paths_without_a_scheme_lie_on_the_default_file_system(spark):
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    default = settings.get("fs.defaultFS")
    assert full_path(spark, "/tmp/records") == "file:/tmp/records"
    settings.set("fs.defaultFS", "hdfs://127.0.0.1:8020")
    try:
        assert full_path(spark, "/tmp/records") == "hdfs://127.0.0.1:8020/tmp/records"
    finally:
        settings.set("fs.defaultFS", default)


def test_damaged_records_are_refused():
    record = frame(b"payload")
    assert unframe(record) == b"payload"
    for i in range(len(record)):
        with pytest.raises(ValueError):
            unframe(record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :])
    with pytest.raises(ValueError):
        unframe(record[:-1])


def longest_match(symbols, pieces):
    n = at = 0
    while at < len(symbols):
        ends = [e for e in range(at + 1, len(symbols) + 1) if tuple(symbols[at:e]) in pieces]
        if not ends:
            return 1
        at, n = ends[-1], n + 1
    return n


def test_piece_counts_equal_greedy_longest_match():
    rng = np.random.default_rng(3)
    for _ in range(60):
        pieces = {tuple(rng.integers(0, 3, rng.integers(1, 6)).tolist()) for _ in range(12)}
        counter = PieceCounter(list(pieces))
        for _ in range(60):
            word = tuple(rng.integers(0, 3, rng.integers(1, 14)).tolist())
            assert counter.count(word) == longest_match(word, pieces)


def test_documents_are_counted_whole(spark):
    counter = WordPieceCounts(FILE)
    rows = count_tokens(odd_documents(spark), FILE).collect()
    by_id = {r.doc_id: r for r in rows if r.doc_id is not None}
    assert len(rows) == len(ODD_TEXTS) + 4
    assert by_id[0].n_tokens == by_id[1].n_tokens == by_id[2].n_words == 0
    assert by_id[8].n_words == 9000 and by_id[8].n_tokens == 9000 * counter._count("word", True)
    vocabulary = ENCODER.get_vocab()
    word, n, at = "üntertitling</w>".replace("ü", "Ã¼"), 0, 0
    while at < len(word):  # the vocabulary writes its pieces in byte characters
        at = max(e for e in range(at + 1, len(word) + 1) if word[at:e] in vocabulary and not ("<" in word[at:e] and e < len(word)))
        n += 1
    assert counter._count("üntertitling", True) == n


def test_differencing_balances_and_keeps_every_item():
    rng = np.random.default_rng(5)
    for windows in (1, 2, 7, 40):
        sizes = rng.integers(1, 4096, 5 * windows)
        window = difference(sizes, windows)
        loads = np.bincount(window, sizes, windows)
        assert loads.sum() == sizes.sum() and loads.max() - loads.min() <= sizes.max()
    assert difference(np.array([8, 7, 6, 5, 4]), 2).tolist() in ([0, 1, 1, 0, 0], [1, 0, 0, 1, 1], [0, 1, 0, 1, 1], [1, 0, 1, 0, 0], [0, 1, 1, 0, 1], [1, 0, 0, 1, 0])
    sizes = rng.integers(1, 4096, 1000)
    loads = np.bincount(fill_windows(sizes), sizes)
    assert loads.max() <= 4096 and 1 - sizes.sum() / (4096 * len(loads)) < 0.03


def test_packed_pieces_cover_every_id_once(spark):
    docs = odd_documents(spark)
    texts, names = defaultdict(list), set()
    for r in pack_documents(docs, FILE, end_id=2).collect():
        assert r.sequence_id not in names and 1 <= r.length <= 4096
        names.add(r.sequence_id)
        assert len(r.ids) == 4 * (r.length if r.length & (r.length - 1) == 0 else 4096)
        assert not any(r.ids[4 * r.length :])
        at = 0
        for part in r.pieces:
            assert part.offset == at
            at += part.length
            texts[part.doc_id].append((part.start, bytes(r.ids[4 * part.offset : 4 * at])))
        assert at == r.length
    assert len(texts) == len({r.doc_id for r in docs.collect()})
    for r in docs.where("doc_id IS NOT NULL AND doc_id <> 3").collect():
        whole = packed_bytes(ids_of(r.text, 2))
        assert b"".join(ids for _, ids in sorted(texts[r.doc_id])) == whole
    assert pack_documents(docs.limit(0), FILE, end_id=2).count() == 0
