"""Writing pictures (PNG) and multi-channel stacks (OME-TIFF) from executors.

Every file is produced inside a grouped kernel: one group is one
picture, one sheet or one volume, so the driver never sees image data. A
file is first written under a temporary name in its target folder and then
renamed, so a retried task never leaves a half-written file under the final
name. Paths go through :mod:`pyarrow.fs`, which reaches local and shared
file systems alike.

The encoders are small helpers: PNG is 8-bit RGB with zlib-compressed rows;
OME-TIFF is an uncompressed little-endian baseline TIFF with one page per
(channel, z) plane in CZYX order and the OME-XML header in the first page's
ImageDescription.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from xml.sax.saxutils import escape

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs


def png_bytes(rgb: np.ndarray, text: dict[str, str] | None = None) -> bytes:
    """Encode an (H, W, 3) uint8 array as PNG, with optional tEXt entries."""
    rgb = np.ascontiguousarray(rgb, dtype=np.uint8)
    h, w = rgb.shape[:2]

    def chunk(kind: bytes, data: bytes) -> bytes:
        return (struct.pack(">I", len(data)) + kind + data
                + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF))

    raw = np.concatenate([np.zeros((h, 1), dtype=np.uint8), rgb.reshape(h, w * 3)], axis=1)
    out = [b"\x89PNG\r\n\x1a\n", chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0))]
    for key, value in (text or {}).items():
        out.append(chunk(b"tEXt", key.encode("latin-1") + b"\x00" + value.encode("latin-1", "replace")))
    out.append(chunk(b"IDAT", zlib.compress(raw.tobytes(), 6)))
    out.append(chunk(b"IEND", b""))
    return b"".join(out)


def ome_xml(shape_czyx, dtype: np.dtype, channel_names, pixel_sizes_xyz) -> str:
    c, z, y, x = shape_czyx
    kind = {np.dtype(np.uint8): "uint8", np.dtype(np.uint16): "uint16",
            np.dtype(np.float32): "float"}[np.dtype(dtype)]
    px, py, pz = pixel_sizes_xyz
    channels = "".join(f'<Channel ID="Channel:0:{i}" Name="{escape(str(n))}" SamplesPerPixel="1"/>'
                       for i, n in enumerate(channel_names))
    return ('<?xml version="1.0" encoding="UTF-8"?>'
            '<OME xmlns="http://www.openmicroscopy.org/Schemas/OME/2016-06">'
            '<Image ID="Image:0"><Pixels ID="Pixels:0" DimensionOrder="XYZCT" '
            f'Type="{kind}" SizeC="{c}" SizeZ="{z}" SizeY="{y}" SizeX="{x}" SizeT="1" '
            f'PhysicalSizeX="{px}" PhysicalSizeY="{py}" PhysicalSizeZ="{pz}">'
            f'{channels}<TiffData IFD="0" PlaneCount="{c * z}"/></Pixels></Image></OME>')


def ome_tiff_bytes(data: np.ndarray, channel_names, pixel_sizes_xyz) -> bytes:
    """Encode a CZYX array (uint8, uint16 or float32) as a multi-page OME-TIFF."""
    data = np.ascontiguousarray(data)
    c, z, y, x = data.shape
    dtype = data.dtype
    bits = dtype.itemsize * 8
    sample_format = 3 if dtype.kind == "f" else 1
    desc = ome_xml(data.shape, dtype, channel_names, pixel_sizes_xyz).encode("utf-8") + b"\x00"
    planes = data.reshape(c * z, y, x)
    plane_bytes = y * x * dtype.itemsize
    n_tags = 10
    ifd_size = 2 + n_tags * 12 + 4
    header = 8
    desc_off = header
    data_off = desc_off + len(desc)
    data_off += data_off % 2
    ifd_off = data_off + plane_bytes * len(planes)
    ifd_off += ifd_off % 2
    out = bytearray(b"II*\x00" + struct.pack("<I", ifd_off))
    out += desc
    out += b"\x00" * (data_off - len(out))
    out += planes.astype(dtype.newbyteorder("<"), copy=False).tobytes()
    out += b"\x00" * (ifd_off - len(out))
    for k in range(len(planes)):
        here = ifd_off + k * ifd_size
        nxt = here + ifd_size if k + 1 < len(planes) else 0
        tags = [
            (256, 4, 1, x), (257, 4, 1, y), (258, 3, 1, bits), (259, 3, 1, 1), (262, 3, 1, 1),
            (270, 2, len(desc) if k == 0 else 1, desc_off if k == 0 else 0),
            (273, 4, 1, data_off + k * plane_bytes), (277, 3, 1, 1),
            (279, 4, 1, plane_bytes), (339, 3, 1, sample_format),
        ]
        out += struct.pack("<H", n_tags)
        for tag, typ, count, value in tags:
            if typ == 3:
                out += struct.pack("<HHIHH", tag, typ, count, value, 0)
            elif typ == 2 and count <= 4:
                out += struct.pack("<HHI4s", tag, typ, count, b"\x00\x00\x00\x00")
            else:
                out += struct.pack("<HHII", tag, typ, count, value)
        out += struct.pack("<I", nxt)
    return bytes(out)


def write_atomically(path: str, data: bytes) -> int:
    """Write ``data`` to ``path`` via a temporary sibling and a rename; return its size."""
    filesystem, target = pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)
    folder = target.rsplit("/", 1)[0]
    filesystem.create_dir(folder, recursive=True)
    tmp = f"{folder}/.{target.rsplit('/', 1)[1]}.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(tmp) as stream:
        stream.write(data)
    filesystem.move(tmp, target)
    return len(data)


def dense_rgb(pixels: pa.Table, height: int, width: int) -> np.ndarray:
    """(row, col, r, g, b) rows onto a black (height, width, 3) canvas."""
    canvas = np.zeros((height, width, 3), dtype=np.uint8)
    rows, cols = pixels["row"].to_numpy(), pixels["col"].to_numpy()
    inside = (rows >= 0) & (rows < height) & (cols >= 0) & (cols < width)
    for i, ch in enumerate("rgb"):
        canvas[rows[inside], cols[inside], i] = pixels[ch].to_numpy()[inside].astype(np.uint8)
    return canvas
