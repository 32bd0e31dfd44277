"""What the jobs return for a small folder of tables with nulls, repeated rows and no rows,
and the whole pipeline on it. All texts, labels and chat turns are made up for the tests."""

from __future__ import annotations

import os
import random
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from salesmart.llm import jobs
from salesmart.session import run_dir

STEMS = {"aa": "ba bo bi lo la".split(), "bb": "tsch krz pfl str ngr".split()}
PHRASE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"


def document_rows() -> list[tuple]:
    draw = random.Random(5)

    def text(lang: str) -> str:
        return " ".join("".join(draw.choices(STEMS[lang], k=3)) for _ in range(60))

    rows = [(k, text(lang), lang) for k, lang in enumerate(["aa", "bb"] * 10)]
    return rows + [(20, rows[0][1], "aa"), (21, f"{text('aa')} {PHRASE.upper()} {text('aa')}", None),
                   (22, "12 -- 3", None), (23, None, "aa"), (24, "", None)]


@pytest.fixture(scope="module")
def folders(spark):
    """One folder with rows and one whose tables are empty."""
    tables = {
        "documents": spark.createDataFrame(
            [(*row, "web", 0) for row in document_rows()],
            "doc_id long, text string, lang string, source string, n_chars long"),
        "benchmark": spark.createDataFrame(
            [(3, PHRASE), (10, PHRASE), (2, "unseen words"), (4, None)], "item_id long, text string"),
        "labels": spark.createDataFrame([(k, 1, int(k % 5 == 0)) for k in range(25)],
                                        "doc_id long, quality int, toxic int")}
    full, empty = run_dir(spark, "jobs_test"), run_dir(spark, "jobs_test")
    for name, table in tables.items():
        table.coalesce(1).write.parquet(f"{full}/{name}.parquet")
        table.limit(0).write.parquet(f"{empty}/{name}.parquet")
    return full, empty


def test_pieces_carry_the_checksum_of_their_ids(spark, folders):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {k: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
           for k, text, _ in document_rows()}
    seen = dict.fromkeys(ids, 0)
    for r in jobs.packed_documents(spark, folders[0]).orderBy("doc_id", "start").collect():
        assert r.start == seen[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        seen[r.doc_id] += r.length
    assert seen == {k: len(v) for k, v in ids.items()}


def test_held_out_parts_follow_the_document_number(spark, folders):
    languages = {r.doc_id: r for r in jobs.document_languages(spark, folders[0]).collect()}
    scores = {r.doc_id: r for r in jobs.document_toxicity(spark, folders[0]).collect()}
    assert len(languages) == len(scores) == 25
    for k in range(25):
        assert languages[k].held_out == (crc32(str(k).encode()) % 4 == 2)
        assert scores[k].held_out == (crc32(str(k).encode()) % 3 == 1)
        assert scores[k].predicted == int(scores[k].score >= 0.7) and 0 <= scores[k].score <= 1
    assert [languages[k].lang_pred for k in (0, 1, 22, 23, 24)] == ["aa", "bb", "und", "und", "und"]


def test_contaminating_items_are_listed_as_text(spark, folders):
    found = {r.doc_id: r for r in jobs.contaminated_documents(spark, folders[0]).collect()}
    assert (found[21].n_words, found[21].n_hit, found[21].n_items) == (134, 14, 2)
    assert found[21].items_sha256 == sha256(b"10,3").hexdigest()
    assert found[23].n_words == 0 and found[23].items_sha256 == sha256(b"").hexdigest()
    assert [k for k, r in found.items() if r.contaminated] == [21]


def test_chat_digests_cover_roles_texts_and_loss(spark):
    rows = [(1, 0, "user", "hé"), (1, 1, "assistant", "<|im_end|>"), (1, 2, "assistant", None),
            (1, 3, "assistant", "b"), (2, 0, "user", None)]
    found = {r.conv_id: r for r in jobs.formatted_chats(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string")).collect()}
    turns = "user\nhé\nassistant\n<|im_end|>\nassistant\n\nassistant\nb\n"
    assert found[1].turns_sha256 == sha256(turns.encode()).hexdigest()
    assert (found[1].n_turns, found[1].loss_chars) == (4, 11)
    assert found[1].loss_sha256 == sha256(b"<|im_end|>b").hexdigest()
    assert (found[2].loss_chars, found[2].loss_sha256) == (0, sha256(b"").hexdigest())


def test_pipeline_drops_copies_benchmark_text_and_what_has_no_language(spark, folders):
    packed = corpus_pipeline.run(spark, folders[0])
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(range(20))


def test_pipeline_without_documents(spark, folders):
    assert corpus_pipeline.run(spark, folders[1]).isEmpty()
