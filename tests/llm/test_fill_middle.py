"""Fill-in-the-middle texts against a plain version, text by text."""

import hashlib
import re
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parent))
from odd_documents import documents, none, text_by_id

from roadlens.llm.fill_middle import Markers, fill_in_middle, restore_texts

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plainly(key, text, moved=50):
    tokens = TOKEN.findall(text)
    name = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    h = [int(name[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= moved:
        return key, len(tokens), "plain", None, None, text
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 80:
        return key, len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return key, len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("moved", [50, 100])
def test_outputs_equal_the_plain_version_and_restore_exactly(spark, moved):
    made = restore_texts(fill_in_middle(documents(spark), moved_percent=moved)).collect()
    texts = text_by_id()
    assert {tuple(r)[:6] for r in made} == {plainly(k, t, moved) for k, t in texts.items()}
    assert {r.doc_id: r.restored for r in made} == texts


def test_texts_with_markers_or_parts_of_them(spark):
    texts = ["a <P> b", "<M>", "<P", "a <", "S> b", "<<S", " M>", "x <P y S> <", "\n\n", "é <é> 日本 <"] * 12
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    made = restore_texts(fill_in_middle(rows, moved_percent=100)).collect()
    assert {tuple(r)[:6] for r in made} == {plainly(k, t, 100) for k, t in enumerate(texts)}
    assert {r.doc_id: r.restored for r in made} == dict(enumerate(texts))
    assert {r.form for r in made} == {"plain", "spm", "psm"}


def test_null_ids_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (4, None)], "doc_id long, text string")
    made = restore_texts(fill_in_middle(rows)).collect()
    assert sorted(r.restored for r in made) == ["", "a b c", "a b c"]
    assert restore_texts(fill_in_middle(none(spark))).count() == 0


def test_markers_that_could_form_by_chance_are_refused():
    with pytest.raises(ValueError):
        Markers("<P>", "<S>", "|M|")
    with pytest.raises(ValueError):
        Markers("aa", "ab", "ac")
