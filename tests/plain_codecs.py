"""Slow reference decoders for baseline JPEG and 8-bit PNG, used to verify the JVM decoder."""

import struct
import zlib

import numpy as np

ZIGZAG_ORDER = sorted(
    np.ndindex(8, 8), key=lambda pos: (sum(pos), pos[0] if sum(pos) % 2 else pos[1])
)
DCT_BASIS = np.cos(np.outer(np.arange(8), np.arange(8) + 0.5) * np.pi / 8) / 2
DCT_BASIS[0] /= np.sqrt(2)


def decode(content):
    """Decode ``content`` to RGB pixels, or return None if it is not a complete JPEG or PNG."""
    if content and content.startswith(b"\xff\xd8") and content.endswith(b"\xff\xd9"):
        return _decode_jpeg(content)
    if content and content.startswith(b"\x89PNG") and content[-8:-4] == b"IEND":
        return _decode_png(content)
    return None


def _decode_png(content):
    chunks, offset = {}, 8
    while offset < len(content):
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        chunks[chunk_type] = (
            chunks.get(chunk_type, b"") + content[offset + 8 : offset + 8 + length]
        )
        offset += length + 12
    width, height, _, colour_type = struct.unpack_from(">IIBB", chunks[b"IHDR"])
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, -1
    )
    filtered = scanlines[:, 1:].reshape(height, width, -1).astype(int)
    samples = np.pad(filtered, ((1, 0), (1, 0), (0, 0))).tolist()
    for y, x, channel in np.ndindex(filtered.shape):
        left, up = samples[y + 1][x][channel], samples[y][x + 1][channel]
        upper_left = samples[y][x][channel]
        paeth = min(
            (left, up, upper_left),
            key=lambda value: abs(left + up - upper_left - value),
        )
        predictor = (0, left, up, (left + up) // 2, paeth)[scanlines[y, 0]]
        samples[y + 1][x + 1][channel] = (
            samples[y + 1][x + 1][channel] + predictor
        ) % 256
    samples = np.uint8(samples)[1:, 1:]
    if colour_type == 3:
        return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[samples[..., 0]]
    return samples[..., [0, 0, 0] if samples.shape[2] < 3 else [0, 1, 2]]


def _parse_huffman_codes(payload):
    codes, code, symbols = {}, 0, iter(payload[17:])
    for length, count in enumerate(payload[1:17], start=1):
        for _ in range(count):
            codes[f"{code:0{length}b}"] = next(symbols)
            code += 1
        code *= 2
    return codes


def _decode_coefficients(bits, dc_codes, ac_codes):
    def read_symbol(codes):
        code = next(bits)
        while code not in codes:
            code += next(bits)
        return codes[code]

    def read_amplitude(size):
        value = int("0" + "".join(next(bits) for _ in range(size)), 2)
        return value if size == 0 or value >> (size - 1) else value - (1 << size) + 1

    coefficients = [read_amplitude(read_symbol(dc_codes))]
    while len(coefficients) < 64 and (run_and_size := read_symbol(ac_codes)):
        coefficients += [0] * (run_and_size >> 4) + [read_amplitude(run_and_size & 15)]
    return coefficients


def _decode_jpeg(content):
    quant_tables, huffman_tables, offset, marker = {}, {}, 2, None
    while marker != 0xDA:
        marker, length = struct.unpack_from(">xBH", content, offset)
        payload, offset = content[offset + 4 : offset + 2 + length], offset + 2 + length
        if marker == 0xDB:
            quant_tables[payload[0]] = payload[1:]
        elif marker == 0xC4:
            huffman_tables[payload[0]] = _parse_huffman_codes(payload)
        elif marker == 0xC0:
            height, width = struct.unpack_from(">xHH", payload)
            components = [
                (factors >> 4, quant_id)
                for factors, quant_id in zip(payload[7::3], payload[8::3])
            ]
    bits = iter(
        "".join(
            f"{byte:08b}" for byte in content[offset:-2].replace(b"\xff\0", b"\xff")
        )
    )

    mcu_size = 8 * components[0][0]
    mcu_grid = -(-height // mcu_size), -(-width // mcu_size)
    planes = [
        np.zeros((8 * n * mcu_grid[0], 8 * n * mcu_grid[1])) for n, _ in components
    ]
    dc_predictors = [0] * len(components)
    for row, column in np.ndindex(mcu_grid):
        for component_idx, (n, quant_id) in enumerate(components):
            dc_id, ac_id = divmod(payload[2 + 2 * component_idx], 16)
            for block_row, block_col in np.ndindex(n, n):
                coefficients = _decode_coefficients(
                    bits, huffman_tables[dc_id], huffman_tables[16 + ac_id]
                )
                coefficients[0] = dc_predictors[component_idx] = (
                    dc_predictors[component_idx] + coefficients[0]
                )
                dct_block = np.zeros((8, 8))
                for pos, coefficient, quant_step in zip(
                    ZIGZAG_ORDER, coefficients, quant_tables[quant_id]
                ):
                    dct_block[pos] = coefficient * quant_step
                top = 8 * (row * n + block_row)
                left = 8 * (column * n + block_col)
                planes[component_idx][top : top + 8, left : left + 8] = (
                    DCT_BASIS.T @ dct_block @ DCT_BASIS
                )

    def upsample(plane):
        factor = len(planes[0]) // len(plane)
        upsampled = plane.repeat(factor, axis=0).repeat(factor, axis=1)
        return np.floor(upsampled[:height, :width] + 0.5).clip(-128, 127)

    luma, cb, cr = [*map(upsample, planes), 0, 0][:3]
    rgb = np.dstack(
        [luma + 1.402 * cr, luma - 0.34414 * cb - 0.71414 * cr, luma + 1.772 * cb]
    )
    return np.floor(rgb + 128.5).clip(0, 255).astype(np.uint8)
