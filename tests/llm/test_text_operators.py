"""Token counts, secrets, subwords, token files and dialogues on small texts."""

from __future__ import annotations

import base64
import hashlib
import json
import random
import re
import uuid
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradewind.llm import dialogues, piece_counts, secrets, simple8b, subwords, token_files
from tradewind.llm.common import BatchCache, tokenizer_file
from tradewind.session import run_folder

# Made up for these tests: odd texts of all kinds.
TEXTS = [
    None, "", " ", "a", "Hello, world. Hello again!", "  two  spaces \n\n\tand tabs ", "naïve 日本語 😀😀 \x00 ...!!!???",
    "don't DON'T it's 3.14 x" + "y" * 3000, "<|endoftext|> is spelled out", "▁ is a mark", "word " * 5000,
]


def table(spark, texts):
    """Documents with a column whose name clashes with results."""
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(0, texts[0], 7), (None, "no id", 7)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int")


def longest_match(text: bytes, pieces: set[bytes]) -> int:
    at = n = 0
    while at < len(text):
        end = next((e for e in range(min(len(text), at + 12), at, -1) if text[at:e] in pieces), None)
        if end is None:
            return 1
        at, n = end, n + 1
    return n


def test_piece_counts_equal_greedy_matching():
    rng = random.Random(3)
    for letters in (b"ab", b"abc"):
        for _ in range(60):
            pieces = {bytes(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(rng.randint(1, 12))}
            counter = piece_counts.PieceCounter(sorted(pieces))
            for _ in range(40):
                word = bytes(rng.choices(b"abc", k=rng.randint(0, 12)))
                assert counter.count(word) == longest_match(word, pieces), (pieces, word)


def test_token_counts_of_odd_rows(spark):
    vocabulary = piece_counts.byte_level_pieces(tokenizer_file("byte_bpe_50k.json"))
    rows = {r.doc_id: r for r in piece_counts.count_tokens(table(spark, TEXTS), vocabulary).collect()}
    assert len(rows) == len(TEXTS) + 1
    assert (rows[0].n_words, rows[0].n_tokens, rows[1].n_tokens) == (0, 0, 0)
    assert rows[3].n_tokens == 1 and rows[10].n_words == 5001
    empty = piece_counts.count_tokens(table(spark, TEXTS).limit(0), vocabulary)
    assert empty.count() == 0 and empty.columns == ["doc_id", "n_words", "n_tokens"]


def der(tag: int, body: bytes) -> bytes:
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def test_secrets():
    # All keys and tokens below are made up for this test.
    numbers = b"".join(der(2, bytes([n + 1]) * 40) for n in range(8))
    key = der(0x30, der(2, b"\x00") + numbers)
    header = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=")
    assert header.startswith("eyJ")
    encoded = base64.b64encode(key).decode()
    lines = "\n".join(encoded[i : i + 64] for i in range(0, len(encoded), 64))
    access = "AKIA" + "Q7" * 8
    assert secrets.find_secrets(None) == secrets.find_secrets("token = abc") == []
    assert secrets.find_secrets('é PassWord: "hunter22"') == [(2, 21, "assign")]
    assert secrets.find_secrets(f"x{access}") == [(1, 21, "access")]
    assert secrets.find_secrets("token=token:abcdefgh") == []  # the failing match uses up the second word
    for text in (encoded, lines, key.hex().upper()):
        assert [(s, e) for s, e, k in secrets.find_secrets(f"- {text} -") if k == "der_key"] == [(2, 2 + len(text))]
    damaged = base64.b64encode(key[:-3]).decode()
    assert not [s for s in secrets.find_secrets(damaged) if s[2] == "der_key"]
    assert [s[2] for s in secrets.find_secrets(f"{header}.e30.c2ln")] == ["signed_token"]
    assert secrets.redact(f"a secret={'ab' * 15} b") == "a [SECRET] b"


@pytest.mark.parametrize(
    "between",
    ["\n    ", "\r\n\t", "\\n", "\\r\\n", "\\\\n", "\n# ", "\n  // ", "\n-- ", "\n> ", '"\n  "', '\\n" +\n  "', "\\n' \\\n '"],
)
def test_keys_in_settings_files_are_found_whole(between):
    # Both keys are made up for this test.
    private = der(0x30, der(2, b"\x00") + b"".join(der(2, bytes([n + 1]) * 40) for n in range(8)))
    field = (4).to_bytes(4, "big") + b"none"
    openssh = b"openssh-key-v1\x00" + field * 3 + (1).to_bytes(4, "big") + bytes(range(200))
    for key, kind in ((private, "der_key"), (openssh, "openssh_key")):
        encoded = base64.b64encode(key).decode()
        lines = between.join(encoded[i : i + 64] for i in range(0, len(encoded), 64))
        text = f"key: -----BEGIN-----{between}{lines}{between}-----END-----"
        start = text.index(lines)
        assert (start, start + len(lines), kind) in secrets.find_secrets(text)
        assert secrets.redact(text) == text.replace(lines, "[SECRET]")


def test_keys_of_all_kinds_are_found():
    # Keys made up for this test, with the right structure only.
    def numbers(sizes):
        return b"".join(der(2, bytes([251 + i % 4]) * n) for i, n in enumerate(sizes))

    scheme = der(0x30, der(6, bytes.fromhex("2a864886f70d01050d")) + der(0x30, bytes(60)))
    digest = der(0x30, der(6, bytes.fromhex("608648016503040201")) + der(5, b""))
    keys = {
        "dsa": der(0x30, der(2, b"\x00") + numbers([128, 20, 128, 128, 20])),
        "encrypted": der(0x30, scheme + der(4, bytes(range(256)))),
    }
    for name, key in keys.items():
        for encode in (base64.b64encode, base64.urlsafe_b64encode):
            text = encode(key).decode()
            for end in ("=", ""):
                bare = text.rstrip("=") + end * (len(text) - len(text.rstrip("=")))
                assert (4, 4 + len(bare), "der_key") in secrets.find_secrets(f"k = {bare} "), (name, end)
    other = (der(0x30, digest + der(4, bytes(64))), der(0x30, der(2, b"\x00") + numbers([8, 8, 8, 8, 8])))
    assert [secrets.is_der_private_key(x) for x in other] == [False, False]


def test_base_secrets_equal_a_plain_scan(sf_mid, spark):
    assign = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rng = random.Random(8)
    parts = ["token", "PASSWD", "api_key", "Secret", ":", "=", " ", '"', "abc", "0123456789abcdef", "AKIA", "Q9" * 9, "é", "\n", "ſecret"]
    texts = [r.text or "" for r in spark.read.parquet(f"{sf_mid}/documents.parquet").collect()]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(2000)]
    for text in texts:
        wanted = [(*m.span(), "assign") for m in re.finditer(assign, text) if len(m[2]) >= 6]
        wanted += [(*m.span(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        wanted += [(*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        found = [s for s in secrets.find_secrets(text) if s[2] in secrets.BASE_KINDS]
        assert sorted(found) == sorted(wanted), text


def test_secret_digests(spark):
    text = "token = " + "0a" * 20  # made up
    rows = {r.doc_id: r for r in secrets.span_digests(secrets.scan_secrets(table(spark, [None, text, ""]))).collect()}
    assert (rows[1].n_assign, rows[1].n_access, rows[1].n_hex) == (1, 0, 1)
    assert rows[1].spans == "assign:0:48,hex:8:48"
    assert rows[1].base_sha256 == hashlib.sha256(rows[1].spans.encode()).hexdigest()
    assert rows[0].spans == rows[2].spans == ""


def test_subwords_equal_the_library_and_decode(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(5)
    letters = " \n\tabcdefghinorst0123.,!-_ABéüñ日本русск😀"
    texts = TEXTS + ["".join(rng.choices(letters, k=rng.randint(1, 150))) for _ in range(300)]
    for row in subwords.encode_documents(table(spark, texts), model).filter("doc_id > 0").collect():
        assert row.ids == library.encode(texts[row.doc_id] or ""), texts[row.doc_id]
        assert row.n_tokens == len(row.ids)
        assert row.restored or "▁" in texts[row.doc_id]
    decoded = table(spark, texts).select("text", subwords.subword_text(subwords.subword_ids("text", model), model).alias("back"))
    assert all(r.back == (r.text or "") for r in decoded.collect() if "▁" not in (r.text or ""))
    assert subwords.encode_documents(table(spark, texts).limit(0), model).count() == 0


def test_batch_cache_refills_after_it_was_full():
    cache = BatchCache(lambda words: [w.upper() for w in words], limit=3)
    for words in (["a", "b"], ["b", "c", "d"], ["e", "f", "g", "h", "a"], ["a"]):
        cache.prepare(w for w in words)  # a generator can be read once only
        assert [cache[w] for w in words] == [w.upper() for w in words]


def test_batch_cache_keeps_words_in_use_when_full():
    computed = []
    cache = BatchCache(lambda words: [computed.append(w) or w.upper() for w in words], limit=3)
    for words in (["a", "b"], ["b", "c", "d"], ["b", "e", "f"]):
        cache.prepare(words)
    assert sorted(computed) == ["a", "b", "c", "d", "e", "f"]
    assert sorted(cache) == ["b", "e", "f"]


@pytest.mark.parametrize("high", [1, 70_000, 2**32, 2**64 - 1])
def test_simple8b_round_trip(high):
    rng = np.random.default_rng(1)
    for n in (0, 1, 59, 1023, 1024, 1025, 9000):
        values = rng.integers(0, high, n, dtype=np.uint64, endpoint=True)
        values[rng.random(n) < 0.5] %= 5
        words, offsets = simple8b.encode(values)
        assert (simple8b.decode(words, offsets, n) == values).all()


def test_token_files_hold_the_tokenizers_ids_in_order(spark):
    source = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_buffer(source)
    path = run_folder(spark, f"token-test-{uuid.uuid4().hex[:6]}")
    texts = [*TEXTS, "Straße ÉCOLE, été. ½ İstanbul ΣΑΣ é"]
    documents = spark.createDataFrame([*enumerate(texts)][::-1], "doc_id bigint, text string").repartition(4)
    token_files.write_token_files(documents, source, path)
    rows = token_files.token_digests(token_files.read_token_files(spark, path)).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        checksum = zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), checksum), text
        start += len(ids)


def test_latin_texts_are_cut_where_the_tokenizer_cuts():
    source = tokenizer_file("word_bpe_49k.json")
    tokenizer, encoder = Tokenizer.from_buffer(source), token_files.WordEncoder(source)
    bits = ["a", "B", "é", "É", "'", "'s", "'LL", "don't", '"', ".", ",", "1", "23", "½", "ª", "µ", "ß", "×", " ", "\n"]
    bits += ["\x85", "\xa0", "\xad", "\x00", "\x1c", "<|", "<|ENDOFTEXT|>", "<|endoftext|>", "Σ", "_", "œ"]
    choose = random.Random(1)
    for _ in range(3000):
        text = "".join(choose.choices(bits, k=choose.randint(0, 12)))
        ids = np.frombuffer(encoder.encode(text), dtype="<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_dialogues_train_each_speaker_once(spark):
    # Chat turns made up for this test.
    turns = [
        (1, 2, "bo", "hi <|im_end|>", 0), (1, 1, "ann", "hello", 0), (1, 0, "system", "be kind", 0),
        (1, 3, None, None, 0), (1, 1, "ann", "hello", 0), (2, None, "ann", "alone", 0), (3, 0, "system", "only", 0),
        (None, 0, "ann", "lost", 0),
    ]
    chats = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string, speaker int")
    rows = {(r.conv_id, r.speaker): r for r in dialogues.perspectives(chats).collect()}
    assert set(rows) == {(1, "ann"), (1, "bo"), (1, "unknown"), (2, "ann")}
    ann = rows[1, "ann"]
    assert ann.n_messages == 4
    assert [ann.text[s.start : s.end] for s in ann.spans] == ["hello<|im_end|>"]
    assert re.findall(r"<\|im_start\|>(.*)\n", ann.text) == ["system", "assistant", "user name=bo", "user name=unknown"]
    assert [rows[1, "bo"].text[s.start : s.end] for s in rows[1, "bo"].spans] == ["hi < |im_end|><|im_end|>"]
    assert dialogues.perspectives(chats.filter(F.lit(False))).count() == 0


def test_long_dialogues_are_divided(spark):
    many = spark.range(5000).selectExpr("1L conv_id", "0L turn", "'ann' role", "cast(id as string) text")
    rows = dialogues.perspectives(many).collect()
    assert len(rows) > 2 and sum(r.n_messages for r in rows) == 5000


def test_parts_of_a_long_dialogue_follow_each_other(spark):
    # Chat turns made up for this test; most share a turn number.
    chat = spark.range(3000).selectExpr("1L conv_id", "id div 2500 turn", "'ann' role", "format_string('%05d', id) text")
    rules = spark.createDataFrame([(1, None, "system", "be kind")], chat.schema)
    rows = sorted(dialogues.perspectives(chat.unionAll(rules).repartition(7)).collect(), key=lambda r: r.part)
    assert [(r.part, r.n_messages) for r in rows] == [(0, 1024), (1, 1024), (2, 953)]
    assert all(r.text.startswith("<|im_start|>system\nbe kind<|im_end|>") for r in rows)
    shown = [r.text[s.start : s.end].removesuffix("<|im_end|>") for r in rows for s in r.spans]
    assert shown == [f"{i:05d}" for i in range(3000)]
