import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from wardflow.llm import alignment
from wardflow.session import work_dir

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def by_hand(texts):
    """Whole texts through both tokenizers, byte by byte."""
    one = Tokenizer.from_file(FILES[0])
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    spell = lambda i: bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode()
    found = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        b = two.encode(text or "") if text else []
        if not text or b"".join(map(spell, b)) != whole:
            found.append(None)
            continue
        sides = []
        for ids, size in ((one.encode(" " + text, add_special_tokens=False).ids, lambda i: len(one.id_to_token(i))), (b, lambda i: len(spell(i)))):
            at, side = 0, []
            for i in ids:
                side.append((i, at, at := at + size(i)))
            sides.append(side)
        ends = sorted({e for _, _, e in sides[0]} & {e for _, _, e in sides[1]})
        groups, begin = [], 0
        for end in ends:
            groups.append("|".join(",".join(str(i) for i, s, e in side if begin < e <= end) for side in sides))
            begin = end
        links, j = [], 0
        for i, s, e in sides[0]:
            while sides[1][j][2] <= s:
                j += 1
            k = j
            while k < len(sides[1]) and sides[1][k][1] < e:
                links.append((i, sides[1][k][0]))
                k += 1
        found.append((len(sides[0]), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(x for f in found if f for x in f[3])
    top = {}
    for (_, b), n in counts.items():
        top[b] = max(top.get(b, 0), n)
    return [(f[0], f[1], f[2], len(f[3]), sum(counts[x] == top[x[1]] for x in f[3]), sum(counts[x] for x in f[3]), f[4]) if f else (0,) * 6 + ("",) for f in found]


# Made-up texts: odd white space, special tokens as text, the model's own space mark, no white space at all, and nothing.
TEXTS = [
    None, "", " ", "a", "hello world", " two  spaces ", "line\nbreak \n\n end\n", "tab\tand wide   space \n", "<|endoftext|> and <s> </s> <unk> <0x0A>",
    "mark ▁ inside", "don't they're 12,345.67", "日本語のテキスト と 漢字", "naïve café ÉTÉ 𝄞𝄞", "emoji 👩‍👩‍👧 ok", "\x00\x01 control", "x" * 500, "a,b;c.d" * 60,
    "漢字" * 200, "hello world", "word " * 300, "The quick (brown) fox, said: \"jump!\" " * 40,
]


@pytest.mark.parametrize("range_bytes", [1 << 16, 40])
def test_every_figure_equals_a_plain_alignment(spark, range_bytes):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)] + [(3, "a b", 1), (None, "hello", 1)], "doc_id long, text string, n_a int").repartition(3)
    got = alignment.align_tokenizers(spark, docs, work_dir(spark, "align"), *FILES, range_bytes=range_bytes)
    want = by_hand([*TEXTS, "a b", "hello"])
    key = lambda r: str(r)
    assert sorted((tuple(r) for r in got.collect()), key=key) == sorted(((i, *w) for i, w in zip([*range(len(TEXTS)), 3, None], want, strict=True)), key=key)
    assert alignment.align_tokenizers(spark, docs.limit(0), work_dir(spark, "align"), *FILES).count() == 0


def test_whole_table_equals_a_plain_alignment(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    want = by_hand([r["text"] for r in rows])
    got = {r["doc_id"]: tuple(r)[1:] for r in alignment.document_alignments(spark, sf0001).collect()}
    assert got == {r["doc_id"]: w for r, w in zip(rows, want, strict=True)}
