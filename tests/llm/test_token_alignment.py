"""Token alignment, compared with a plain loop over the tokenizers' own output."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from pitwall.llm import token_alignment
from pitwall.llm.token_alignment import Aligner, align_tokens

# Made up to hold what tokenizers treat specially.
TEXTS = ["The colour of the harbour.", "the the  the\n\n the", "<|endoftext|> </s> <s>ok", "naïve 東京は大きい 🏎️", " lead", "tail ",
         "▁mark", "a\u0000b\r\n\tc", "    four", "x" * 3000, "Ünïcödé ½²", "", None, "the the  the\n\n the"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def _spans(tokens):
    end, spans = 0, []
    for token in tokens:
        spans.append((end, end := end + len(token)))
    return spans


def _expected(texts, folder):
    """Per text: counts, groups and links by comparing every two tokens' byte ranges."""
    bytes_of = Aligner(folder).a.tokens
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    found = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        pieces = [second.id_to_piece(k) for k in b]
        second_bytes = [bytes.fromhex(p[3:5]) if p.startswith("<0x") else p.replace("▁", " ").encode() for p in pieces]
        if not text or b"".join(second_bytes) != b" " + text.encode():
            found.append((0, 0, "", []))
            continue
        in_a, in_b = _spans([bytes_of[k] for k in a]), _spans(second_bytes)
        groups, start = [], 0
        for end in sorted({e for _, e in in_a} & {e for _, e in in_b}):
            groups.append("|".join(",".join(str(k) for k, (s, e) in zip(ids, spans) if start <= s and e <= end)
                                   for ids, spans in ((a, in_a), (b, in_b))))
            start = end
        links = [(x, y) for x, (s, e) in zip(a, in_a) for y, (t, u) in zip(b, in_b) if s < u and t < e]
        found.append((len(a), len(b), ";".join(groups), links))
    return found


def test_alignment_equals_a_plain_loop(spark, folder, monkeypatch):
    monkeypatch.setattr(token_alignment, "FREQUENT", 40)  # so that rare pairs take the other way
    expected = _expected(TEXTS, folder)
    documents = Counter(pair for *_, links in expected for pair in set(links))
    most = Counter()
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(None, None)], "doc_id long, text string").selectExpr("*", "1 AS row", "2 AS a")
    rows = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs, folder).collect()}
    assert rows.pop(None) == (0, 0, 0, 0, 0, 0, "")
    for k, (n_a, n_b, groups, links) in enumerate(expected):
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert rows[k] == (n_a, n_b, len(groups.split(";")) if groups else 0, len(links), sum(documents[x] == most[x[0]] for x in links),
                           sum(documents[x] for x in links), digest), TEXTS[k]


def test_very_long_texts(folder):
    aligner = Aligner(folder)
    for text in (" " * 1_000_000, "a" * 1_000_000, "é1" * 200_000):
        n_a, n_b, groups, links = aligner.align(text)
        assert n_a > 0 and n_b > 0 and len(links) >= max(n_a, n_b)


def test_few_windows_are_remembered(folder, monkeypatch):
    monkeypatch.setattr(token_alignment, "REMEMBERED", 2)
    text = "one two three four five one two three"
    small, large = Aligner(folder), Aligner(folder)
    first = small.align(text)
    monkeypatch.setattr(token_alignment, "REMEMBERED", 100)
    assert first[2] == large.align(text)[2] and len(small.windows) <= 2


def test_words_seen_before_are_not_encoded_again(folder, monkeypatch):
    aligner, encoded = Aligner(folder), []
    encode = aligner.encode_bytes
    monkeypatch.setattr(aligner, "encode_bytes", lambda text: encoded.append(text) or encode(text))
    for text in ("red green red  blue green", "green red", "blue green white"):
        aligner.align(text)
    assert encoded == [" red green  blue", " blue white"]


def test_remembered_words_align_as_in_whole_texts(folder):
    aligner = Aligner(folder)
    # Made up: white space of several kinds and lengths, between words, at a text's ends and alone.
    texts = ["a b", "a  b ", "b a ", " a\n b  a", "a\u3000b \x1c a", "  ", "b\t a's 12", "a's 12 b\n ", "東京 a 東京", "a ▁ b", "a b"]
    for text, (n_a, n_b, groups, links) in zip(texts, _expected(texts, folder)):
        assert (aligner.align(text) or (0, 0, "", []))[:3] == (n_a, n_b, groups), text
        if groups:
            assert [(x >> 32, x & 0xFFFFFFFF) for x in aligner.align(text)[3].tolist()] == links, text


def test_pieces_that_cross_words(folder, tmp_path):
    with open(tmp_path / "piece_bpe_32k.model", "wb") as model:
        sentencepiece.SentencePieceTrainer.train(
            sentence_iterator=iter(["to be or not to be"] * 50), model_writer=model, vocab_size=290, model_type="bpe", byte_fallback=True,
            split_by_whitespace=False, normalization_rule_name="identity", remove_extra_whitespaces=False, hard_vocab_limit=False)
    for name in ("byte_bpe_50k.json", "byte_bpe_50k.tiktoken"):
        os.symlink(os.path.join(folder, name), tmp_path / name)
    aligner, texts = Aligner(str(tmp_path)), ["to be or not to be", "not to be", "or to be"]
    assert any(" " in token.strip().decode("utf-8", "replace") for token in aligner.b.tokens)
    for text, expected in zip(texts, _expected(texts, str(tmp_path))):
        assert aligner.align(text)[:3] == expected[:3], text


def test_empty_table(spark, folder):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), folder).isEmpty()
