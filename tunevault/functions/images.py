"""Picture formats and sizes from bytes, and sizes encoded in stored image names.

Format, PNG and GIF sizes are fixed-offset reads done with built-in binary
functions. A JPEG size needs a walk over its segments, which is the one thing done
in Python: an Arrow-batched pandas UDF that only ever receives JPEG bytes.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading bytes that identify each format (hex of the first four or eight bytes).
PNG_MAGIC = "89504E470D0A1A0A"
GIF_MAGICS = ("474946383761", "474946383961")  # GIF87a, GIF89a
JPEG_MAGICS = ("FFD8FFE0", "FFD8FFE1")

# Start-of-frame markers C0-CF, less C4 (Huffman tables), C8 (reserved) and CC (arithmetic coding).
JPEG_FRAME_MARKERS = frozenset(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}

SIZE_STRUCT = T.StructType([T.StructField("width", T.IntegerType()), T.StructField("height", T.IntegerType())])


def image_format(content: Column) -> Column:
    """'png', 'gif', 'jpeg' or 'unknown' from the first eight bytes."""
    head8 = F.hex(F.substring(content, 1, 8))
    head6 = F.hex(F.substring(content, 1, 6))
    head4 = F.hex(F.substring(content, 1, 4))
    long_enough = F.octet_length(content) >= 8
    return (
        F.when(~long_enough | content.isNull(), F.lit("unknown"))
        .when(head8 == PNG_MAGIC, F.lit("png"))
        .when(head6.isin(*GIF_MAGICS), F.lit("gif"))
        .when(head4.isin(*JPEG_MAGICS), F.lit("jpeg"))
        .otherwise(F.lit("unknown"))
    )


def _unsigned(hex_text: Column) -> Column:
    return F.conv(hex_text, 16, 10).cast("bigint")


def _be(content: Column, offset: int, width: int) -> Column:
    """Big-endian unsigned integer of ``width`` bytes at 0-based ``offset``."""
    return _unsigned(F.hex(F.substring(content, offset + 1, width)))


def _le16(content: Column, offset: int) -> Column:
    low = F.hex(F.substring(content, offset + 1, 1))
    high = F.hex(F.substring(content, offset + 2, 1))
    return _unsigned(F.concat(high, low))


def _signed32(value: Column) -> Column:
    return F.when(value >= 2**31, value - 2**32).otherwise(value)


def _positive(value: Column) -> Column:
    return F.when(value > 0, value.cast("int"))


def png_gif_size(content: Column, fmt: Column) -> tuple[Column, Column]:
    """(width, height) for PNG and GIF bytes; null for other formats or short data."""
    length = F.octet_length(content)
    png = (fmt == "png") & (length >= 24)
    gif = (fmt == "gif") & (length >= 10)
    width = F.when(png, _signed32(_be(content, 16, 4))).when(gif, _le16(content, 6))
    height = F.when(png, _signed32(_be(content, 20, 4))).when(gif, _le16(content, 8))
    return width, height


def jpeg_size_of(data: bytes | None) -> tuple[int | None, int | None]:
    """Height and width from the first start-of-frame segment, as (width, height)."""
    if data is None:
        return None, None
    i, n = 2, len(data)
    while i + 4 <= n:
        if data[i] != 0xFF:
            return None, None
        marker = data[i + 1]
        seg_len = int.from_bytes(data[i + 2 : i + 4], "big")
        if marker in JPEG_FRAME_MARKERS:
            if i + 9 > n:
                return None, None
            height = int.from_bytes(data[i + 5 : i + 7], "big")
            width = int.from_bytes(data[i + 7 : i + 9], "big")
            return width, height
        if seg_len < 2:
            return None, None
        i += 2 + seg_len
    return None, None


# Ship this module with the UDF so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(SIZE_STRUCT)
def jpeg_size(content: pd.Series) -> pd.DataFrame:
    sizes = [jpeg_size_of(b) for b in content]
    frame = pd.DataFrame(sizes, columns=["width", "height"], dtype="Int64")
    return frame.astype("Int32")


def image_size(content: Column, fmt: Column) -> tuple[Column, Column]:
    """(width, height) for any format; zero or unreadable sizes are null."""
    png_w, png_h = png_gif_size(content, fmt)
    jpeg = jpeg_size(F.when(fmt == "jpeg", content))
    width = F.when(fmt == "jpeg", jpeg["width"].cast("bigint")).otherwise(png_w)
    height = F.when(fmt == "jpeg", jpeg["height"].cast("bigint")).otherwise(png_h)
    known = (width > 0) & (height > 0)
    return F.when(known, _positive(width)), F.when(known, _positive(height))


# A stored image name may carry its size: '<anything>-<w>x<h>.png|gif|jpeg'.
NAME_SIZE_PATTERN = "-([0-9]+)x([0-9]+)\\.(png|gif|jpeg)\\z"


def size_from_name(uri: Column) -> tuple[Column, Column]:
    has_size = uri.rlike(NAME_SIZE_PATTERN)
    width = F.when(has_size, F.regexp_extract(uri, NAME_SIZE_PATTERN, 1).try_cast("int"))
    height = F.when(has_size, F.regexp_extract(uri, NAME_SIZE_PATTERN, 2).try_cast("int"))
    return width, height
