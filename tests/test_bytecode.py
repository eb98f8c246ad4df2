import random
import subprocess
import sys
from functools import partial

from pyspark import cloudpickle

from chainsift.functions import kernels
from chainsift.functions.bytecode import (
    code_bytes,
    count_bytes,
    instructions_only,
    opcode_counts,
)
from chainsift.plans.features import opcode_features
from chainsift.plans.lookalikes import code_families
from tests import awkward, by_hand
from tests.support import evaluate, collect_rows, collect_sorted_tuples, write_tables


def generate_bytecodes(count: int) -> list[bytes]:
    rng = random.Random(3)
    return [rng.randbytes(rng.choice([0, 1, 2, 33, 300])) for _ in range(count)]


def test_decodes_hex_digit_pairs_left_to_right(spark):
    decoded = evaluate(
        spark, ["0x556", "0x0", "0x", "F3f3", "0X55", "55 ", None], code_bytes
    )
    assert decoded == [b"\x55\x06", b"\x00", b"", b"\xf3\xf3", None, None, None]


def test_opcode_counts_match_reference_implementation(spark):
    texts = [
        *awkward.CODES,
        *(code.hex()[1:] for code in generate_bytecodes(100)),
        "55f3" * 100_000,
    ]
    bytecodes = map(by_hand.code_of, texts)
    expected = [
        None if code is None else by_hand.count_opcodes(code) for code in bytecodes
    ]
    assert (
        evaluate(spark, texts, lambda text: opcode_counts(code_bytes(text))) == expected
    )


def test_histogram_counts_every_byte_value(spark):
    bytecodes = generate_bytecodes(50)
    histograms = evaluate(spark, bytecodes, lambda code: count_bytes(code, range(256)))
    assert histograms == [
        [code.count(value) for value in range(256)] for code in bytecodes
    ]


def test_instructions_only_skips_push_operands(spark):
    def disassemble(code: bytes) -> bytes:
        instructions, bytes_to_skip = bytearray(), 0
        for byte in code:
            if bytes_to_skip:
                bytes_to_skip -= 1
            else:
                bytes_to_skip = byte - 0x5F if 0x60 <= byte <= 0x7F else 0
                instructions.append(0x60 if bytes_to_skip else byte)
        return bytes(instructions)

    bytecodes = [
        *generate_bytecodes(200),
        b"\x60\n\x61\r\x85\x55",
        b"\x7f\x55",
        bytes(range(256)) * 200,
    ]
    assert evaluate(spark, bytecodes, instructions_only) == [
        disassemble(code) for code in bytecodes
    ]


def test_invalid_bytecode_is_quarantined_unchanged(spark, tmp_path):
    bytecodes = {"good": "0x55", "absent": None, "garbled": "0xzz"}
    contracts = [
        {"contract_id": contract_id, "bytecode": code}
        for contract_id, code in bytecodes.items()
    ]
    data_dir = write_tables(tmp_path / "data", smart_contracts=contracts)
    features_df = opcode_features(spark, data_dir, str(tmp_path))
    assert collect_sorted_tuples(features_df.select("contract_id", "n_sstore")) == [
        ("good", 1)
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "invalid_code/v1"))
    ) == [
        ("absent", None, "missing_bytecode"),
        ("garbled", "0xzz", "bad_bytecode"),
    ]


def test_contracts_differing_only_in_constants_share_a_family(spark, tmp_path):
    bytecodes = ["0x60aa55", "0x60AA55", "0x61bbcc55", "0x60aa56"]
    contracts = [
        {"contract_id": f"c{i}", "bytecode": code} for i, code in enumerate(bytecodes)
    ]
    families_df = code_families(
        spark, write_tables(tmp_path, smart_contracts=contracts)
    )
    assert collect_rows(
        families_df.select("contracts", "variants", "contract_id").sort("contract_id")
    ) == [
        {"contracts": 3, "variants": 2, "contract_id": contract_id}
        for contract_id in ("c0", "c1", "c2")
    ]


def test_pickled_kernel_loads_without_package_installed():
    pickled_kernel = cloudpickle.dumps(
        partial(kernels.cluster_products, models=[], horizons=[])
    )
    worker_script = "import pickle, sys; sys.modules['chainsift'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", worker_script], input=pickled_kernel, check=True
    )
