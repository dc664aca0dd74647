"""Session helpers: the shared work folder and small file-system operations.

Checkpoints, staged tables, saved models and job outputs live under the
folder the cluster names in ``spark.checkpoint.dir``. Every job run takes a
fresh sub-folder, so reruns never collide; the library removes nothing. Only
a local session without that setting gets a private temporary folder, which
is then registered as its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is unset: a cluster session must name a shared folder"
        )
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="sentiflow-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder for one run of a job."""
    return f"{work_root(spark)}/sentiflow/{label}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder; empty if it is absent."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def write_json_settings(spark: SparkSession, path: str, text: str) -> None:
    """Store a small JSON document as a one-line text file at ``path``."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(path)


def read_json_settings(spark: SparkSession, path: str) -> str:
    """Read back a document stored by :func:`write_json_settings`."""
    rows = spark.read.text(path).take(1)
    if not rows:
        raise FileNotFoundError(path)
    return rows[0][0]
