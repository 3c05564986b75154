"""Token counts, alignment and conversation repair against brute force, on small rows with odd ones among them."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kestrel.llm import alignment, queries, repair, stretches, tokencounts
from kestrel.llm.counted import join_counted

FOLDER = os.environ["TOKENIZER_DIR"]
# Made-up texts: white space of all kinds, special strings, the pieces' own space sign, copies.
TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "x\n y\n\n  z \t w", "one two, three!", "one two, three!", "naïve Ärger 東京 🙂 don't",
    "a<|endoftext|>b <|endoftext|> <s> <0x0A>", "sign ▁ here", "no\xa0 break  space", "tab\t\tend\r\n", "word " * 30_000, "x" * 5_000,
]


def rows(spark, texts=TEXTS):
    made = [(i, t, "mine", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(made, "doc_id long, text string, word string, row int")


def test_stretches_join_to_the_text_and_windows_cut_alike():
    for text in TEXTS[1:]:
        assert "".join(stretches.cut(text)) == text
        small = [s for window in stretches.windows(text, 7) for s in stretches.cut(window)]
        assert [s for s in small if s] == [s for s in stretches.cut(text) if s]


def test_token_counts_equal_the_library(spark):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, queries.COUNTED_TOKENIZER))
    got = {r.doc_id: r for r in tokencounts.count_tokens(rows(spark), tokenizer.to_str()).collect()}
    for i, text in enumerate(TEXTS):
        assert got[i].n_tokens == len(tokenizer.encode(text or "", add_special_tokens=False).ids), text
        assert got[i].n_bytes == len((text or "").encode())
    assert tokencounts.count_tokens(rows(spark, [None]).where("false"), tokenizer.to_str()).count() == 0


def aligned_plainly(text, a, b):
    """Groups and links of one text by comparing all tokens with each other."""
    byte_of = alignment.byte_characters()
    one = [(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    two = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    if not text or any(b"".join(x for _, x in tokens) != (" " + text).encode() for tokens in (one, two)):
        return None
    spans = []
    for tokens in (one, two):
        ends = list(itertools.accumulate(len(x) for _, x in tokens))
        spans.append([(i, end - len(x), end) for (i, x), end in zip(tokens, ends)])
    links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
    cuts = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
    groups = ";".join("|".join(",".join(str(i) for i, _, e in side if start < e <= end) for side in spans) for start, end in zip([0, *cuts], cuts))
    return len(one), len(two), len(cuts), links, hashlib.sha256(groups.encode()).hexdigest()


@pytest.mark.parametrize("block, remembered", [(alignment.BLOCK, alignment.REMEMBERED), (3, 8)])
def test_alignment_equals_comparing_all_tokens(spark, monkeypatch, block, remembered):
    monkeypatch.setattr(alignment, "BLOCK", block)
    monkeypatch.setattr(alignment, "REMEMBERED", remembered)
    texts = [t[:3_000] if t else t for t in TEXTS]
    files = [os.path.join(FOLDER, name) for name in (queries.COUNTED_TOKENIZER, queries.PIECES_FILE)]
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    got = {r.doc_id: r for r in alignment.align_documents(rows(spark, texts), a.to_str(), queries.tokenizer_file(queries.PIECES_FILE)).collect()}
    a.encode_special_tokens = True
    expected = [aligned_plainly(t or "", a, b) for t in texts]
    counts = Counter(link for e in expected if e for link in e[3])
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(n, best.get(j, 0))
    assert len(got) == len(texts) and sum(e is None for e in expected) == 3
    for i, e in enumerate(expected):
        r = got[i]
        found = (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256)
        if e is None:
            assert found == (0,) * 6 + ("",)
            continue
        links = e[3]
        assert found == (*e[:3], len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), e[4]), texts[i]
    assert alignment.align_documents(rows(spark, [None]).where("false"), a.to_str(), queries.tokenizer_file(queries.PIECES_FILE)).count() == 0


def repaired_plainly(turns):
    """Cheapest edits of a short conversation by trying all: cost, letters, repaired turns."""
    seen, ways = set(), {(0, "", ())}

    def inserted(found):
        more = set(found)
        for _ in range(3):
            more |= {(c + 3, e + "I", t + ((role, ""),)) for c, e, t in more for role in ("user", "assistant")}
            more = pruned(more)
        return more

    def pruned(found):
        fits = {x for x in found if re.fullmatch(r"s?(ua)*u?", "".join(r[:1] or "?" for r, _ in x[2]))}
        least = min((c for c, _, _ in fits), default=0)
        return {x for x in fits if x[0] <= least + 10}

    ways = inserted(ways)
    for role, text in turns:
        end = text.rstrip(" \t\n\v\f\r")
        gone = not end or (role, text) in seen
        extra = 0 if end[-1:] in ("." , "!", "?") else 3
        seen.add((role, text))
        new = {(c + 4, e + "D", t) for c, e, t in ways}
        if not gone:
            new |= {(c + extra, e + "K", t + ((role, text),)) for c, e, t in ways}
            new |= {(c + extra + 3, e + "R", t + ((r, text),)) for c, e, t in ways for r in ("user", "assistant")}
        ways = inserted(pruned(new))
    return min(x for x in ways if re.fullmatch(r"(s?(ua)+)?", "".join(r[:1] or "?" for r, _ in x[2])))


def made_up_conversations(n):
    rng = random.Random(4)
    texts = ["Yes.", "No!", "well", " ", "So?", "Yes."]
    return [[(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rng.choice(texts)) for _ in range(rng.randrange(1, 7))] for _ in range(n)]


def test_repairs_equal_trying_all_edits(spark):
    made = made_up_conversations(150)
    turns = spark.createDataFrame([(i, k * 2 if k else None, r, t, "x") for i, conv in enumerate(made) for k, (r, t) in enumerate(conv)], "conv_id long, turn long, role string, text string, audit string")
    got = {r.conv_id: r for r in repair.audit(turns.repartition(5)).collect()}
    whole = repair.repaired(turns).orderBy("place").collect()
    for i, conv in enumerate(made):
        cost, letters, fixed = repaired_plainly(conv)
        assert (got[i].cost, got[i].audit) == (cost, letters), conv
        assert got[i].repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in fixed).encode()).hexdigest()
        assert [(r.role, r.text) for r in whole if r.conv_id == i] == list(fixed)
        assert got[i].gaps == max(0, len(conv) - 2)
    assert repair.audit(turns.where("false")).count() == 0


def test_edits_are_ordered_like_their_letters(monkeypatch):
    rng = random.Random(5)
    # With so small a prime, many different edits have equal hashes.
    for prime in (repair._PRIME, 7):
        monkeypatch.setattr(repair, "_PRIME", prime)
        nodes = [repair.START]
        for _ in range(600):
            nodes.append(rng.choice(nodes[-40:]).then(rng.choice("DDDDK")))
        for _ in range(3000):
            a, b = rng.choice(nodes), rng.choice(nodes)
            assert repair.before(a, b) == (a.letters() < b.letters())
            assert a.up_to(a.depth // 2).letters() == a.letters()[: a.depth // 2]


def test_null_turns_and_long_conversations(spark):
    long = spark.range(20_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat(F.col("id").cast("string"), F.lit(".")).alias("text"))
    odd = spark.createDataFrame([(None, None, None, None), (2, None, "user", "Hi.")], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in repair.audit(long.union(odd)).collect()}
    assert got[1].audit == "K" * 20_000 and got[1].cost == 0
    assert (got[None].audit, got[None].blank, got[2].audit) == ("D", 1, "KI")


@pytest.mark.parametrize("most", [0, 2, 3, 100])
def test_counted_join_finds_every_row(spark, most):
    left = spark.createDataFrame([(k % 7, k) for k in range(50)] + [(1, 99)] * 30, "key int, value int")
    table = left.groupBy("key").agg(F.count("*").alias("uses"), F.max("value").alias("last"))
    joined = join_counted(left, table, "key", most=most)
    assert sorted(joined.collect()) == sorted(left.join(table.drop("uses"), "key").collect())
