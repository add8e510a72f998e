import os
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fleetlake.llm import bpe, token_records
from fleetlake.llm.common import WordMemo, WordTable

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up texts: scripts, signs and tokens that are easy to get wrong.
TEXTS = ["", None, "   ", "The theory's end, isn't it? 12345", "ΑΣ ΣΣ Σ İstanbul ǅ", "x<|endoftext|>y <|startoftext|>",
         "a\x1cb a\x85b a b", "日本語テキスト 한국어 ไทย", "a" * 500 + "b" * 300, "the" * 400, "😀😃 👨‍👩‍👧 �\x00",
         "é ̀x ﬁ K Å", "same row", "same row", "word " * 30000]


@pytest.fixture(scope="module")
def library():
    t = Tokenizer.from_file(FILE)
    t.no_truncation()
    t.no_padding()
    return t


def test_ids_and_decoded_text_equal_those_of_the_library(documents, library):
    rows = bpe.encode_and_decode(documents(TEXTS), FILE).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = library.encode(TEXTS[row.id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_long_words_merge_as_short_ones_do():
    coder = bpe.WordBpe(FILE)
    for word in (b"understanding", b"a", b"aaaaaaaaaaaaaaaaaaaa", "überß".encode()):
        assert coder.long_word(word) == coder.short_words([word])[0]


def test_records_read_back_in_order_of_id(spark, documents, library, tmp_path):
    docs = documents(TEXTS).repartition(3)
    token_records.write_records(docs, FILE, f"{tmp_path}/records", end_id=1)
    rows = token_records.index_records(spark, f"{tmp_path}/records", f"{tmp_path}/index").orderBy("id").collect()
    start = 0
    for i, (row, text) in enumerate(zip(rows, TEXTS, strict=True)):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row.id, row.start, row.n_tokens, row.ids_crc32) == (i, start, len(ids), crc32(ids.tobytes()))
        with open(f"{tmp_path}/records/{row.file}", "rb") as f:  # a shuffled read needs the index alone
            f.seek(row.offset)
            head = f.read(token_records.HEAD.size)
            body = f.read(token_records.HEAD.unpack(head)[0] + 5)
        assert token_records.unframe(memoryview(head + body), 0)[1].tolist() == ids.tolist()
        start += len(ids)


def test_damaged_records_are_noticed():
    record = token_records.frame(7, np.arange(5), 2) + b"\n"
    assert token_records.unframe(memoryview(record), 0)[0] == 7
    for at in (0, 9, 14, len(record) - 3):
        damaged = record[:at] + bytes([record[at] ^ 1]) + record[at + 1:]
        with pytest.raises(ValueError):
            token_records.unframe(memoryview(damaged), 0)


def test_empty_table(spark, documents, tmp_path):
    none = documents([])
    assert bpe.encode_and_decode(none, FILE).count() == 0
    token_records.write_records(none, FILE, f"{tmp_path}/records")
    assert token_records.index_records(spark, f"{tmp_path}/records", f"{tmp_path}/index").count() == 0


def test_word_memo_asks_only_for_new_words():
    asked = []

    def encode(words):
        assert words
        asked.extend(words)
        return [w.upper() for w in words]

    memo = WordMemo(encode, limit=1)
    texts = [[b"a", b"b"], [b"c"], [b"a", b"b", b"a"], []]
    assert [memo([t]) for t in texts] == [[b"AB"], [b"C"], [b"ABA"], [b""]]
    assert sorted(asked) == [b"a", b"b", b"c"]


def test_word_table_remembers_words_and_forgets_beyond_its_limit():
    asked = []

    def encode(words):
        asked.append(sorted(words.to_pylist()))
        return [w.encode()[::-1] for w in words.to_pylist()]

    table = WordTable(encode, limit=2)
    assert table([b"ab cd\tab", b"", b" cd "]) == [b"badcba", b"", b"dc"]
    assert table([b"cd ef"]) == [b"dcfe"]
    assert table([b"ab cd"]) == [b"badc"]
    assert asked == [["", "ab", "cd"], ["ef"], ["ab"]]


def test_words_with_special_tokens_keep_the_ids_of_the_others():
    coder = bpe.WordBpe(FILE)
    plain = coder.encode_words(pa.array(["it's", "Ünter,", "a1"]))
    mixed = coder.encode_words(pa.array(["it's", "x<|endoftext|>", "Ünter,", "a1"]))
    assert [mixed[0], *mixed[2:]] == plain
    assert np.frombuffer(mixed[1], np.int32)[-1] == coder.special["<|endoftext|>"]
