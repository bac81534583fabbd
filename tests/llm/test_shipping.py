import subprocess
import sys

from pyspark import cloudpickle

from recorte.llm import (
    byte_bpe,
    lexical_search,
    periodic_runs,
    simhash,
    substrings,
    token_files,
    top_k,
    toxicity,
    vector_dedup,
    web_archives,
)

EXECUTOR_CALLABLES = [
    byte_bpe._Encoder,
    lexical_search._build_segments,
    lexical_search._search_segments,
    periodic_runs._collapse_batches,
    simhash._compute_fingerprints,
    substrings._AnchorSearch,
    token_files._encode_documents,
    top_k._search_tile,
    toxicity._count_subwords,
    vector_dedup._verify_candidate_pairs,
    web_archives._read_ranges,
]


def test_executor_callables_unpickle_without_package_installed():
    unpickle_script = "import pickle, sys; sys.modules['recorte'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(EXECUTOR_CALLABLES),
        check=True,
    )
