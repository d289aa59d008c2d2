"""Helpers for building small test images with known pixel values."""

import struct
import zlib

import numpy as np

_COLOUR_TYPES = {1: 0, 2: 4, 3: 2, 4: 6}


def make_solid_image(colour, width: int = 12, height: int = 10) -> np.ndarray:
    return np.broadcast_to(
        np.array(colour, np.uint8).reshape(-1), (height, width, np.size(colour))
    ).copy()


def make_noise_image(
    seed: int, width: int = 16, height: int = 12, channels: int = 3
) -> np.ndarray:
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, channels), np.uint8
    )


def shift_red_mean(pixels: np.ndarray, delta: float) -> np.ndarray:
    """Return a copy of the image with values clipped to 250 and the red channel mean then raised by ``delta``."""
    shifted = pixels.clip(max=250)
    red = shifted.reshape(-1, shifted.shape[2])[:, 0]
    red += int(delta)
    red[: round(delta % 1 * len(red))] += 1
    return shifted


def build_png_file(
    scanlines: list[bytes],
    width: int,
    bit_depth: int,
    colour_type: int,
    **chunks: bytes,
) -> bytes:
    header = struct.pack(
        ">IIBBBBB", width, len(scanlines), bit_depth, colour_type, 0, 0, 0
    )
    data = zlib.compress(b"".join(b"\0" + scanline for scanline in scanlines))
    typed_chunks = (
        chunk_type.encode() + content
        for chunk_type, content in {
            "IHDR": header,
            **chunks,
            "IDAT": data,
            "IEND": b"",
        }.items()
    )
    framed_chunks = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in typed_chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed_chunks)


def encode_png(pixels: np.ndarray, **chunks: bytes) -> bytes:
    """Encode pixels as a greyscale, greyscale-alpha, RGB or RGBA PNG, depending on the channel count."""
    return build_png_file(
        [row.tobytes() for row in pixels],
        pixels.shape[1],
        8,
        _COLOUR_TYPES[pixels.shape[2]],
        **chunks,
    )


def encode_bmp(pixels: np.ndarray) -> bytes:
    height, width, _ = pixels.shape
    data = b"".join(
        row[:, ::-1].tobytes() + bytes(-3 * width % 4) for row in pixels[::-1]
    )
    header = struct.pack("<IiiHHII16x", 40, width, height, 1, 24, 0, len(data))
    return b"BM" + struct.pack("<I4xI", 54 + len(data), 54) + header + data


def _build_jpeg_segment(marker: int, content: bytes) -> bytes:
    return bytes([0xFF, marker]) + struct.pack(">H", len(content) + 2) + content


def make_solid_jpeg(
    samples: list[int],
    progressive=False,
    subsampled=False,
    adobe_transform: int | None = None,
) -> bytes:
    """Build a solid-colour 32x16 JPEG without a codec. ``samples`` holds one value per component."""
    components = range(1, len(samples) + 1)
    block_counts = [
        4 if subsampled and component == 1 else 1 for component in components
    ]
    bits = ""
    for mcu in range(2 if subsampled else 8):
        for sample, n_blocks in zip(samples, block_counts):
            for block in range(n_blocks):
                dc_diff = 0 if mcu or block else sample - 128
                size = abs(dc_diff).bit_length()
                value = (
                    f"{dc_diff if dc_diff > 0 else dc_diff + (1 << size) - 1:0{size}b}"
                    if size
                    else ""
                )
                bits += f"{size:04b}{value}{'' if progressive else '0'}"
    bits += "1" * (-len(bits) % 8)
    component_specs = b"".join(
        bytes([component, 0x22 if n_blocks == 4 else 0x11, 0])
        for component, n_blocks in enumerate(block_counts, 1)
    )
    scan_header = bytes([len(samples)]) + b"".join(
        bytes([component, 0]) for component in components
    )
    scan_header += bytes([0, 0 if progressive else 63, 0])
    return b"".join(
        [
            b"\xff\xd8",
            (
                _build_jpeg_segment(0xE0, b"JFIF\0\1\1\0\0\1\0\1\0\0")
                if adobe_transform is None
                else _build_jpeg_segment(
                    0xEE, b"Adobe\0\x64\0\0\0\0" + bytes([adobe_transform])
                )
            ),
            _build_jpeg_segment(0xDB, bytes([0] + [8] * 64)),
            _build_jpeg_segment(
                0xC2 if progressive else 0xC0,
                struct.pack(">BHHB", 8, 16, 32, len(samples)) + component_specs,
            ),
            _build_jpeg_segment(
                0xC4, bytes([0x00, 0, 0, 0, 12, *[0] * 12, *range(12)])
            ),
            _build_jpeg_segment(0xC4, bytes([0x10, 1, *[0] * 15, 0])),
            _build_jpeg_segment(0xDA, scan_header),
            int(bits, 2).to_bytes(len(bits) // 8).replace(b"\xff", b"\xff\0"),
            b"\xff\xd9",
        ]
    )


def with_orientation(
    jpeg: bytes, orientation: int, byte_order: str = ">", directory_at: int = 8
) -> bytes:
    """Return the JPEG with an added EXIF segment in which another tag precedes the orientation tag."""
    entries = struct.pack(
        f"{byte_order}HHHIIHHIHHI", 2, 0x0100, 4, 1, 7, 0x0112, 3, 1, orientation, 0, 0
    )
    header = (b"MM" if byte_order == ">" else b"II") + struct.pack(
        f"{byte_order}HI", 42, directory_at
    )
    return (
        jpeg[:2] + _build_jpeg_segment(0xE1, b"Exif\0\0" + header + entries) + jpeg[2:]
    )


def apply_orientation(pixels: np.ndarray, orientation: int | None) -> np.ndarray:
    """Rotate or flip the image upright according to its EXIF orientation."""
    transposed = pixels.swapaxes(0, 1)
    variants = [np.fliplr(pixels), np.rot90(pixels, 2), np.flipud(pixels), transposed]
    variants += [np.rot90(pixels, -1), np.rot90(transposed, 2), np.rot90(pixels)]
    return dict(enumerate(variants, 2)).get(orientation, pixels)
