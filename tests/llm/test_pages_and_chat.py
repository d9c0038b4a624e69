import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelwise.llm import block_labeller, chat_format, main_text, web_archive
from labelwise.llm.capture_index import merge_runs, merged_index
from labelwise.session import fresh_dir


def test_labeller_on_held_out_pages():
    pages, labels = block_labeller.labelled_pages(200, seed=99)
    labeller = block_labeller.trained_labeller()
    found = [labeller.probabilities([block_labeller.block_vectors(p)])[0] > 0.5 for p in pages]
    assert np.mean(np.concatenate(found) == np.concatenate(labels)) > 0.99


def test_main_text(spark):
    page = ("<html><head><title>T</title><script>var t='</p>';</script></head><nav><a href=/>Home</a></nav><article><h1>A &amp;\n b"
            "</h1><p><b>One<br>two<p>Three</article><div class=comments><p>Nice text</p></div><footer>&copy; us</footer>")
    rows = [(1, page), (2, None), (3, ""), (4, page), (4, page), (5, "<nav>Menu</nav>")]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("text", F.lit("old"))
    found = main_text.extract_text(pages).collect()
    assert sorted((r.page_id, r.text) for r in found) == [
        (1, "A & b\nOne two\nThree"), (2, ""), (3, ""), (4, "A & b\nOne two\nThree"), (4, "A & b\nOne two\nThree"), (5, "")]
    assert main_text.extract_text(pages.where(F.lit(False))).count() == 0


def test_archives_read_back(spark):
    """Payloads hold record separators and text that looks like a record."""
    same = "x\r\n\r\n\r\nWARC/1.1\r\n\r\ny\r\n"
    rows = [(3, "http://b.org/x", same), (1, "http://a.b.org/", same), (2, None, None), (5, "http://b.org/", "é" * 9000),
            (6, "http://b.org/\n1", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = fresh_dir(spark, "test-archives")
    web_archive.write_archives(pages, path)
    captures = web_archive.read_captures(spark, path)
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in captures.collect()}
    assert found == {1: (len(same), "response", None), 3: (len(same), "revisit", 1), 2: (0, "response", None),
                     6: (0, "revisit", 2), 5: (18000, "response", None)}
    keys = [r.url_key for r in merged_index(captures, ["url_key", "captured_at", "archive", "offset"]).collect()]
    assert keys == sorted(keys) and len(keys) == len(rows)
    assert merged_index(captures.where(F.lit(False)), ["url_key", "captured_at"]).count() == 0


def test_archives_keep_large_ids_and_refuse_damaged_payloads(spark):
    big, path = 2 ** 60 + 7, fresh_dir(spark, "archives")
    pages = spark.createDataFrame([(big, "http://a.org/", "same"), (big + 1, "http://a.org/b", "same"), (None, None, "same")],
                                  "page_id long, url string, html string")
    web_archive.write_archives(pages.coalesce(1), path)
    found = {(r.page_id, r.refers_to) for r in web_archive.read_captures(spark, path).collect()}
    assert found == {(big, None), (big + 1, big), (None, None)}
    lines = spark.read.option("lineSep", web_archive.BLANK_LINE).text(path)
    lines.select(F.regexp_replace("value", "^same$", "lame")).write.option("lineSep", web_archive.BLANK_LINE).text(path + "-damaged")
    with pytest.raises(Exception, match="damaged payload"):
        web_archive.read_captures(spark, path + "-damaged").collect()


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(1)
    for k in range(9):
        runs = [sorted(rng.choices(range(20), k=rng.randint(0, 6))) for _ in range(k)]
        assert [runs[a][b] for a, b in merge_runs(runs)] == sorted(sum(runs, []))


def test_chat_turns_read_back(spark):
    """The conversation is made up; its texts imitate control strings."""
    texts = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|x|> <", "", "a\\\\<\\\\|"]
    part = lambda kind, text=None, ref=None, units=None: (kind, text, ref, units)
    rows = [(1, i, role, [part("text", t)]) for i, (role, t) in enumerate(zip(["us\ner", "assistant", None, "<|a|>"], texts))]
    rows += [(2, 0, "user", [part("text", "see <"), part("text", "|"), part("image", ref="i.png", units=2), part("audio", ref="a")]),
             (2, 1, "assistant", None)]
    turns = chat_format.format_turns(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat_format.PARTS}"))
    found = {(r.conv_id, r.turn): r for r in turns.collect()}
    for conv, turn, role, parts in rows[:4]:
        row = found[conv, turn]
        assert chat_format.read_turn(row.formatted) == (role or "", parts[0][1])
        assert row.formatted.count("<|") == 2
    assert chat_format.unescape(found[1, 1].formatted[found[1, 1].loss_start:found[1, 1].loss_stop]) == texts[1]
    media = found[2, 0]
    assert [(a.type, a.ref, a.n_tokens) for a in media.attachments] == [("image", "i.png", 512), ("audio", "a", 25)]
    assert media.formatted == "<|im_start|>user\nsee <\\|<|image|><|audio|><|im_end|>\n"
    sums = {r.conv_id: r for r in chat_format.conversation_digests(turns).collect()}
    assert (sums[1].n_turns, sums[1].loss_chars, sums[2].loss_chars) == (4, len(texts[1]), 0)
    assert chat_format.conversation_digests(turns.where(F.lit(False))).count() == 0


def test_chat_keeps_large_conversation_ids_beside_missing_ones(spark):
    """The conversations are made up."""
    big = 2 ** 60 + 7
    rows = [(big, 0, "user", "a"), (None, 0, "user", "b"), (big, 1, "assistant", "c")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1)
    turns = chat_format.format_turns(messages.withColumn("parts", chat_format.text_part(F.col("text"))))
    assert {(r.conv_id, r.n_turns) for r in chat_format.conversation_digests(turns).collect()} == {(big, 2), (None, 1)}
