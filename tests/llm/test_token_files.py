import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from letralake.llm.columns import stored
from letralake.llm.token_files import END_ID, Segment, document_index, encode_documents, pack
from tests.llm.rows import documents, odd_documents, prose

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_any_token_is_read_back():
    rng = np.random.default_rng(1)
    for ids in (rng.integers(0, 300, 5000), rng.integers(0, 2 ** 32, 1500), np.zeros(513), np.zeros(0)):
        ids = ids.astype(np.uint32)
        segment = Segment(pack(ids))
        assert segment.size == len(ids) and (segment.tokens(0, len(ids)) == ids).all()
        for i in rng.integers(0, max(len(ids), 1), 40 if len(ids) else 0):
            assert segment.token(int(i)) == ids[i]
            assert (segment.tokens(int(i), int(i) + 9) == ids[i:i + 9]).all()


def expected(texts):
    tokenizer, start, rows = Tokenizer.from_file(FILE), 0, []
    for t in texts:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [END_ID]
        rows.append((start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return rows


def test_documents_match_the_tokenizer(spark):
    texts = [prose(50, 1), None, "", " \n\n x", "It's <|endoftext|> he'll a.b,c!! 12 3² İΣΣ é  y\x1cz\ttab\r\n",
             "ÉTÉ été's", "日本語 テキスト", prose(3000, 2)]
    docs = documents(spark, texts).repartition(3)
    rows = document_index(stored(encode_documents(docs, FILE), "tokens")).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == expected(texts)


def test_odd_rows_and_empty_table(spark):
    odd = odd_documents(spark)
    rows = document_index(stored(encode_documents(odd, FILE), "tokens")).collect()
    assert len(rows) == odd.count()
    assert sum(r["n_tokens"] for r in rows) == max(r["start"] + r["n_tokens"] for r in rows)
    assert document_index(stored(encode_documents(odd.limit(0), FILE), "tokens")).count() == 0
