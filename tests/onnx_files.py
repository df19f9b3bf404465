"""Build minimal ONNX models for tests. The protobuf messages are encoded by hand as ``onnx`` is not a dependency."""

import numpy as np

_ELEMENT_TYPES = {"float32": 1, "int64": 7}


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_value_info(name: str, dtype: str) -> bytes:
    return _encode_message(
        (1, name),
        (2, _encode_message((1, _encode_message((1, _ELEMENT_TYPES[dtype]))))),
    )


def build_onnx_model(
    inputs: dict[str, str], initializers: dict[str, np.ndarray], nodes: list[str]
) -> bytes:
    """Serialize a model from node specs like ``sum = Add a b``. Its output is the last node's float32 result."""
    graph = [
        (2, "test"),
        *[(11, _encode_value_info(name, dtype)) for name, dtype in inputs.items()],
    ]
    for name, array in initializers.items():
        shape = [(1, size) for size in array.shape]
        graph.append(
            (
                5,
                _encode_message(
                    *shape,
                    (2, _ELEMENT_TYPES[array.dtype.name]),
                    (8, name),
                    (9, array.tobytes())
                ),
            )
        )
    for node in nodes:
        output, _, op_type, *node_inputs = node.split()
        graph.append(
            (
                1,
                _encode_message(
                    *[(1, name) for name in node_inputs], (2, output), (4, op_type)
                ),
            )
        )
    return _encode_message(
        (1, 8),
        (8, _encode_message((2, 13))),
        (7, _encode_message(*graph, (12, _encode_value_info(output, "float32")))),
    )
