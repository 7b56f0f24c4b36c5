"""Direct file access from tasks, for cases where Spark's readers would list or load too much."""

from urllib.parse import quote

from pyarrow import fs

from tripflow.session import pickle_module_by_value

pickle_module_by_value(__name__)


def open_folder(path: str) -> fs.FileSystem:
    """Return a file system rooted at a PyArrow-supported path from ``storage.qualify_path``."""
    uri = quote(path.replace("s3a://", "s3://", 1), safe=":/@")
    filesystem, base_path = fs.FileSystem.from_uri(uri)
    return fs.SubTreeFileSystem(base_path, filesystem)
