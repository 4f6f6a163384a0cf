"""Where jobs write their tables.

Jobs write sinks, state and lineage cuts under the shared folder the
cluster names in ``spark.checkpoint.dir``; every run takes a fresh
sub-folder, so nothing has to be deleted and reruns never collide.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster it must be set (``spark.checkpoint.dir``): a folder on one
    machine is invisible to the other executors, so this raises. A
    ``local[...]`` session without one gets a fresh scratch folder, since
    there every task runs on this machine."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        if not conf_dir:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
        return conf_dir.rstrip("/")
    root = sc.getCheckpointDir()
    if not root:
        if conf_dir:
            sc.setCheckpointDir(conf_dir)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="clicklens-"))
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder all executors share"
            )
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/clicklens/{job}/{uuid.uuid4().hex}"


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a file, in whatever store Spark reads."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()
