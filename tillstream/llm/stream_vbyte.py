"""Stream VByte codec for 32-bit integers (Lemire, Kurz and Rupp, 2018).

Each value is stored as one to four little-endian data bytes. A separate control stream packs the widths
of four values into each byte, two bits per value, least significant bits first. The decoder gets a group's
layout from a single table lookup, without inspecting the data bytes. The last group is zero-padded.
"""

import numpy as np

# Lookup tables with one row per control byte and one column per value in the group.
_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
_WIDTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
_GROUP_BYTES = _WIDTHS.sum(axis=1)
_FROM_GROUP_END = np.cumsum(_WIDTHS, axis=1) - _WIDTHS - _GROUP_BYTES[:, None]
_MASKS = (256**_WIDTHS - 1).astype(np.uint32)
_USED_BYTE_MASKS = (np.arange(4) < _WIDTHS[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode `values` and return the control and data streams."""
    groups = np.pad(values.astype("<u4", copy=False), (0, -len(values) % 4)).reshape(
        -1, 4
    )
    codes = (groups > 0xFF).astype(np.uint8) + (groups > 0xFFFF) + (groups > 0xFFFFFF)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return (
        control.tobytes(),
        np.compress(
            _USED_BYTE_MASKS.take(control, axis=0).ravel(), groups.view(np.uint8)
        ).tobytes(),
    )


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode the first `count` values from the control and data streams."""
    control_bytes = np.frombuffer(control, dtype=np.uint8)
    starts = np.cumsum(_GROUP_BYTES.take(control_bytes))[
        :, None
    ] + _FROM_GROUP_END.take(control_bytes, axis=0)
    uint32_windows = np.ndarray(
        len(data), dtype="<u4", buffer=data + bytes(3), strides=(1,)
    )
    return (uint32_windows.take(starts) & _MASKS.take(control_bytes, axis=0)).ravel()[
        :count
    ]
