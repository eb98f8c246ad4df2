"""Row-by-row reference implementations in plain Python, used to compute expected test results."""

import json
import re

import numpy as np
import pyarrow.parquet as pq

from chainsift.plans.shared_sql import OPCODE_BYTES


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def code_of(bytecode: str | None) -> bytes | None:
    if bytecode is None or not re.fullmatch("(0x)?[0-9a-fA-F]*", bytecode):
        return None
    return bytes(
        int(pair, 16) for pair in re.findall("..?", bytecode.removeprefix("0x"))
    )


def count_opcodes(code: bytes) -> list[int]:
    return [code.count(opcode) for opcode in OPCODE_BYTES]


def _reject_json_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")


def message_of(payload: bytes | None) -> dict | None:
    """Parse a payload as a JSON object, keeping integers as strings. Return None if invalid."""
    try:
        parsed = json.loads(
            (payload or b"").decode(),
            parse_int=str,
            parse_constant=_reject_json_constant,
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def _with_opcode_counts(rows: list[dict]) -> list[dict]:
    decoded = [(row, code_of(row.get("bytecode"))) for row in rows]
    return [
        row | {"counts": count_opcodes(code)}
        for row, code in decoded
        if code is not None
    ]


def read_valid_contracts(data_dir: str) -> list[dict]:
    return _with_opcode_counts(table(data_dir, "smart_contracts"))


def read_valid_messages(data_dir: str) -> list[dict]:
    """Return valid messages with their opcode counts, ordered by offset."""
    records = sorted(
        table(data_dir, "contract_messages"), key=lambda row: row["record_offset"]
    )
    messages = [row | (message_of(row["payload"]) or {}) for row in records]
    return _with_opcode_counts(
        [message for message in messages if message.get("address")]
    )


def build_count_matrix(rows: list[dict]) -> np.ndarray:
    return np.array([row["counts"] for row in rows], float).reshape(
        -1, len(OPCODE_BYTES)
    )


def compute_stddevs(counts: np.ndarray) -> np.ndarray:
    return counts.std(axis=0, ddof=1) if len(counts) > 1 else np.zeros(counts.shape[1])


def scale_counts(counts: np.ndarray, std) -> np.ndarray:
    return np.divide(counts, std, out=np.zeros_like(counts), where=np.array(std) != 0)


def assign_clusters(points: np.ndarray, centroids) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centroid and the squared distance to it."""
    distances = ((points[:, None, :] - np.array(centroids)) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def means(points: np.ndarray, assignments: np.ndarray, centroids) -> np.ndarray:
    clusters = [
        points[assignments == cluster_id] for cluster_id in range(len(centroids))
    ]
    return np.array(
        [
            members.mean(axis=0) if len(members) else centroid
            for members, centroid in zip(clusters, centroids)
        ]
    )
