"""Text preprocessing for LLM training: classify, deduplicate, decontaminate and tokenize a corpus.

Each operator reads only the specified columns. Other columns are ignored unless listed in `keep`, which passes them
through; outputs replace passthrough columns of the same name. Empty input yields an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

from tidymill.llm.bpe import decode_tokens, encode_texts
from tidymill.llm.decontamination import find_contamination
from tidymill.llm.fingerprints import compare_texts, fingerprint_documents
from tidymill.llm.importance import fit_importance_model, resample
from tidymill.llm.language_id import fit_language_filters, identify_language
from tidymill.llm.minhash import Similarity
from tidymill.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tidymill.llm.repeated_spans import remove_repeated_spans
from tidymill.llm.token_counts import count_tokens
from tidymill.llm.token_files import read_token_files, write_token_files
from tidymill.llm.toxicity import fit_toxicity_model, score_toxicity
from tidymill.llm.vocabularies import tokenizer_path

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Similarity",
    "compare_texts",
    "count_tokens",
    "decode_tokens",
    "drop_near_duplicates",
    "encode_texts",
    "find_contamination",
    "fingerprint_documents",
    "fit_importance_model",
    "fit_language_filters",
    "fit_toxicity_model",
    "identify_language",
    "near_duplicate_classes",
    "read_token_files",
    "remove_repeated_spans",
    "resample",
    "score_toxicity",
    "tokenizer_path",
    "write_token_files",
]
