"""The text queries over whole tables, against plain Python over the same rows."""

import base64
import hashlib
import os
import re
import zlib
from collections import defaultdict

import pytest
import tiktoken
from tokenizers import Tokenizer

from meteolake.llm import queries

from .test_simhash import plain_simhash

#: How the vocabulary of the rank file cuts texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def folder(data_root):
    """Tables with nulls, empty texts and repeated rows."""
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def sha256(data) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def found(frame, *columns):
    """Rows by their first column, which must be unique."""
    rows = [tuple(r) for r in frame.select(*columns).collect()]
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r[1:] for r in rows}


def id_bytes(ids) -> bytes:
    return b"".join(i.to_bytes(4, "little") for i in ids)


def test_token_round_trip(spark, folder, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encode = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    expected = {key: (len(ids := encode(text)), sha256(id_bytes(ids)), sha256(text)) for key, text in texts.items()}
    assert found(queries.token_round_trip(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_token_archive(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    expected, start = {}, 0
    for key in sorted(texts):
        ids = [*tokenizer.encode(texts[key], add_special_tokens=False).ids, 2]
        expected[key] = (start, len(ids), zlib.crc32(id_bytes(ids)))
        start += len(ids)
    assert found(queries.token_archive(spark, folder), "doc_id", "start", "n_tokens", "ids_crc32") == expected


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_benchmark_hits(spark, folder, texts):
    windows = defaultdict(set)
    for item, text in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect():
        words = words_of(text)
        for i in range(max(1, len(words) - 9)) if words else ():
            windows[tuple(words[i : i + 10])].add(item)
    lengths = {len(window) for window in windows}
    expected = {}
    for key, text in texts.items():
        words, hit, items = words_of(text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if own := windows.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    items |= own
        names = sorted(str(i) for i in items if i is not None)
        expected[key] = (len(words), len(hit), len(items), sha256(",".join(names)), bool(hit))
    assert sum(row[4] for row in expected.values()) > 5
    assert found(queries.benchmark_hits(spark, folder), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


def test_document_fingerprints(spark, folder, texts):
    order = sorted(texts, reverse=True)
    rows = found(queries.document_fingerprints(spark, folder), "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")
    assert rows.keys() == texts.keys()
    prints = {}
    for key, following in zip(order, order[1:] + order[:1]):
        text, third = texts[key], len(texts[key]) // 3
        edited = text[: len(text) - third] + texts[following][:third]
        n, digest, own, own_edited, near_edited, near_next = rows[key]
        assert (n, digest) == (len(text), sha256(edited))
        assert prints.setdefault(text, own) == own and prints.setdefault(edited, own_edited) == own_edited
        assert 0 <= near_edited <= 1 and 0 <= near_next <= 1 and (near_next == 1 or own != rows[following][2])


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


CERTAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits_of(m)) <= 19 and luhn(digits_of(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits_of(m)) <= 15),
}


def test_personal_spans(spark, folder, texts):
    rows = found(queries.personal_spans(spark, folder), "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")
    assert rows.keys() == texts.keys()
    for key, text in texts.items():
        spans = {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text) if holds(m[0])] for kind, (pattern, holds) in CERTAIN.items()}
        certain = [span for own in spans.values() for span in own]
        assert rows[key][:5] == (*map(len, spans.values()), sha256(",".join(certain)))
        assert set(certain) <= set(rows[key][5].split(","))


def test_simhash_groups(spark, folder, texts):
    values = {key: plain_simhash(text) for key, text in texts.items()}
    keys = defaultdict(list)
    for key, value in values.items():
        keys[value].append(key)
    expected, left = {}, set(keys)
    while left:
        group = [left.pop()]
        for value in group:
            near = [other for other in left if (other ^ value).bit_count() <= 2]
            left.difference_update(near)
            group += near
        root = min(key for value in group for key in keys[value])
        expected |= {key: (f"{value:016x}", root) for value in group for key in keys[value]}
    assert found(queries.simhash_groups(spark, folder), "doc_id", "fingerprint", "component_id") == expected


def test_page_archive(spark, folder):
    payloads = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    first = {}
    for key in sorted(payloads):
        first.setdefault(payloads[key], key)
    digest = lambda data: base64.b32encode(hashlib.sha1(data).digest()).decode()
    expected = {key: (len(data), digest(data), *(("response", None) if first[data] == key else ("revisit", first[data]))) for key, data in payloads.items()}
    assert found(queries.page_archive(spark, folder), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == expected


def test_document_licenses(spark, folder, texts):
    rows = found(queries.document_licenses(spark, folder), "doc_id", "license", "score", "licenses")
    assert rows.keys() == texts.keys()
    for key, (name, score, names) in rows.items():
        assert (name is None) == (score is None) == (not names)
        assert name is None or (0.8 <= score <= 1 and f"{name}:" in names and texts[key])
