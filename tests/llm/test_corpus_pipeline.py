import zlib
from collections import Counter

import numpy as np
from samples import odd_documents
from tokenizers import Tokenizer

import corpus_pipeline
from shopflow.llm import jobs


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    odd_documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    # Made-up labels; no document is toxic, so the filter has nothing to drop.
    spark.createDataFrame([(i, 0) for i in range(9)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, left = odd_documents(spark), {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns, name
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        left[name] = docs.count()
    documents = docs.collect()
    assert left["toxicity"] == odd_documents(spark).count()
    assert left["exact_dedup"] == left["near_dedup"] == 9
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    lengths = Counter()
    for r in packed:
        lengths[r.sequence_id] += r.length
    assert packed and max(lengths.values()) <= 4096
    # The result holds the token ids themselves.
    encoder, found = Tokenizer.from_file(jobs.tokenizer_file()), Counter()
    for r in packed:
        for part in r.pieces:
            found[part.doc_id] += part.length
            if part.length == part.doc_tokens:
                text = next(d.text for d in documents if d.doc_id == part.doc_id)
                wanted = [*encoder.encode(text or "", add_special_tokens=False).ids, 2]
                assert np.frombuffer(r.ids, "<u4")[part.offset : part.offset + part.length].tolist() == wanted
    assert set(found) == {d.doc_id for d in documents}


def test_listed_pieces_have_the_checksums_of_their_documents(spark, tmp_path):
    docs = odd_documents(spark)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    listed = jobs.packed_sequences_job(spark, str(tmp_path))
    assert listed.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    encoder, expected = Tokenizer.from_file(jobs.tokenizer_file()), Counter()
    for r in docs.collect():
        ids = np.array([*encoder.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.update((r.doc_id, at, len(ids[at : at + 4096]), zlib.crc32(ids[at : at + 4096]), len(ids)) for at in range(0, len(ids), 4096))
    assert Counter(tuple(r)[:5] for r in listed.collect()) == expected
