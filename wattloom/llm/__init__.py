"""Preparing a text corpus for training: filtering, deduplication, scoring, mixing and sharding."""

import sys

from pyspark import cloudpickle

from wattloom.llm.bottom_k import Similarity
from wattloom.llm.decontamination import drop_contaminated, find_contamination
from wattloom.llm.exact_dedup import drop_exact_copies, find_exact_copies
from wattloom.llm.katz import KatzModel
from wattloom.llm.licences import LicenceClassifier
from wattloom.llm.mixing import mix_sources
from wattloom.llm.near_dedup import drop_near_copies, find_near_copies
from wattloom.llm.phrase_dedup import remove_repeated_phrases
from wattloom.llm.sharding import assign_shards, write_shards
from wattloom.llm.suffix_dedup import remove_repeated_bytes
from wattloom.llm.toxicity import ToxicityModel

__all__ = [
    "KatzModel",
    "LicenceClassifier",
    "Similarity",
    "ToxicityModel",
    "assign_shards",
    "drop_contaminated",
    "drop_exact_copies",
    "drop_near_copies",
    "find_contamination",
    "find_exact_copies",
    "find_near_copies",
    "mix_sources",
    "remove_repeated_bytes",
    "remove_repeated_phrases",
    "write_shards",
]

# Pickle this package's functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
