"""Token ids of extreme texts, and tokenizer files with other rules."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest

from merchlens.llm.packing import checked_tokenizer, pack_documents


def stored_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_blank_runs_keep_the_ids_of_tokenizers(spark):
    from tokenizers import Tokenizer

    texts = [f"a{blank * 1_000_000}b" for blank in " \t\n"] + [" " * 1_000_000, "a b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    parts: dict[int, list] = {}
    for r in pack_documents(docs).collect():
        parts.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
    original = Tokenizer.from_file(stored_tokenizer())
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(x for _, x in sorted(parts[i])), "<u4")
        assert np.array_equal(ids, [*original.encode(text, add_special_tokens=False).ids, 1])


@pytest.mark.parametrize("change", [
    {"pre_tokenizer": {"type": "Whitespace"}},
    {"normalizer": {"type": "Lowercase"}},
    {"pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": True, "trim_offsets": True, "use_regex": True}},
    {"pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}},
])
def test_other_rules_are_refused(scratch, change):
    with open(stored_tokenizer(), encoding="utf-8") as file:
        changed = json.load(file) | change
    path = os.path.join(scratch, "tokenizer.json")
    with open(path, "w", encoding="utf-8") as file:
        json.dump(changed, file)
    with pytest.raises(ValueError, match="byte-level"):
        checked_tokenizer(path)


def test_other_kinds_of_files_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        checked_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
