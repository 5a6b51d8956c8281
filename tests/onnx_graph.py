"""Encode a tiny ONNX graph (MatMul then Softmax) by hand, for testing the onnx loader.

Only the protobuf fields this graph needs are written; the weights are made up by
the caller.
"""

import numpy as np


def _varint(n: int) -> bytes:
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _field(num: int, value) -> bytes:
    if isinstance(value, int):
        return _varint(num << 3) + _varint(value)
    if isinstance(value, str):
        value = value.encode()
    return _varint((num << 3) | 2) + _varint(len(value)) + value


def _value_info(name: str, dims: list) -> bytes:
    dim_msgs = b"".join(_field(1, _field(2, d) if isinstance(d, str) else _field(1, d)) for d in dims)
    tensor_type = _field(1, 1) + _field(2, dim_msgs)  # elem_type FLOAT, shape
    return _field(1, name) + _field(2, _field(1, tensor_type))


def matmul_softmax_model(weights: np.ndarray) -> bytes:
    """ONNX bytes computing softmax(x @ weights.T) for x of shape [n, dim]."""
    classes, dim = weights.shape
    w_t = np.ascontiguousarray(weights.T.astype("<f4"))
    initializer = _field(1, dim) + _field(1, classes) + _field(2, 1) + _field(8, "W") + _field(9, w_t.tobytes())
    matmul = _field(1, "x") + _field(1, "W") + _field(2, "z") + _field(3, "mm") + _field(4, "MatMul")
    softmax = _field(1, "z") + _field(2, "p") + _field(3, "sm") + _field(4, "Softmax")
    graph = (_field(1, matmul) + _field(1, softmax) + _field(2, "g") + _field(5, initializer)
             + _field(11, _value_info("x", ["n", dim])) + _field(12, _value_info("p", ["n", classes])))
    opset = _field(1, "") + _field(2, 13)
    return _field(1, 8) + _field(7, graph) + _field(8, opset)
