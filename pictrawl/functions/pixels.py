"""Decoding of images stored in a binary column.

Spark's ``image`` data source only reads files, so this module calls its underlying decoder, the JDK's ImageIO,
from a small Java UDF, ``DescribeImage.java``. Pixel data is therefore never serialized to Python or shuffled. The
UDF is compiled on first use with the Janino compiler bundled with Spark, so there is nothing to install.
"""

import io
import zipfile
from functools import cache
from importlib.resources import files as resources
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pictrawl.functions.content import image_format
from pictrawl.schemas import SIGNATURE

DECODABLE_FORMATS = ("jpeg", "png", "bmp", "tiff")
JPEG_QUALITY = 95

_UDF_NAME = "describe_image"
_SIGNATURE_SCHEMA = ", ".join(f"{name}: double" for name in SIGNATURE)
_IMAGE_SCHEMA = (
    "width int, height int, orientation int, new_width int, new_height int, "
    f"signature struct<{_SIGNATURE_SCHEMA}>, content binary"
)
_registration_lock = Lock()


def _to_java_array(spark: SparkSession, element_type, *elements):
    array = spark.sparkContext._gateway.new_array(element_type, len(elements))
    for index, element in enumerate(elements):
        array[index] = element
    return array


def _to_java_udf(spark: SparkSession, instance):
    """Wrap ``instance`` as a UDF via reflection, as Py4J would pick arbitrarily between two ``udf`` overloads."""
    lang = spark._jvm.java.lang
    sql = "org.apache.spark.sql"
    param_types = (
        lang.Class.forName(f"{sql}.{name}")
        for name in ("api.java.UDF6", "types.DataType")
    )
    udf = lang.Class.forName(f"{sql}.functions").getMethod(
        "udf", _to_java_array(spark, lang.Class, *param_types)
    )
    result_type = spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(_IMAGE_SCHEMA)
    return udf.invoke(None, _to_java_array(spark, lang.Object, instance, result_type))


@cache
def _register_udf(spark: SparkSession) -> None:
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook((resources(__package__) / "DescribeImage.java").read_text("utf-8"))
    jar = io.BytesIO()
    with zipfile.ZipFile(jar, "w") as archive:
        for name, bytecode in sorted(compiler.getBytecodes().items()):
            archive.writestr(
                zipfile.ZipInfo(f"{name.replace('.', '/')}.class"), bytecode
            )
    spark._jsparkSession.addArtifact(jar.getvalue(), "pictrawl-images.jar")

    udf = _to_java_udf(
        spark,
        compiler.getClassLoader().loadClass("pictrawl.DescribeImage").newInstance(),
    )
    # Mark the UDF nondeterministic so the optimizer does not inline it into filters and decode each file twice.
    spark._jsparkSession.udf().register(_UDF_NAME, udf.asNondeterministic())


def with_image(
    files: DataFrame,
    max_side: int | None = None,
    only: Column | bool = True,
    encode_as: Column | str | None = None,
    quality: int = JPEG_QUALITY,
    upright: bool = False,
) -> DataFrame:
    """Add an ``image`` struct for rows where ``body`` is a complete JPEG, PNG, BMP or TIFF and ``only`` is true.

    The struct contains the original ``width`` and ``height`` and, for JPEGs, the EXIF ``orientation``. ``new_width``,
    ``new_height`` and the six-value colour ``signature`` are computed after downscaling to ``max_side`` and, if
    ``upright`` is set, applying the orientation. With ``encode_as``, ``content`` holds the resulting image in that
    format; ``rgb`` gives raw row-major pixels, three bytes each. Large images are decoded in strips, so any size is
    supported.
    """
    if max_side is not None and max_side < 1:
        raise ValueError(f"the largest side must be at least 1, not {max_side}")
    if not 1 <= quality <= 100:
        raise ValueError(f"quality must be from 1 to 100, not {quality}")
    with _registration_lock:
        _register_udf(files.sparkSession)
    source_format = F.when(F.lit(only), image_format(F.col("body"), DECODABLE_FORMATS))
    options = (
        F.lit(max_side).cast("int"),
        F.lit(upright),
        F.lit(encode_as).cast("string"),
        F.lit(quality),
    )
    return files.withColumn(
        "image", F.call_udf(_UDF_NAME, "body", source_format, *options)
    )
