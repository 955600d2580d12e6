"""Idempotent writes that add files to a directory exactly once across retries."""

import uuid
from collections.abc import Callable

from clickwake.files import SharedPath


def write_idempotently(
    root: SharedPath, write_id: str, write_fn: Callable[[str], object]
) -> SharedPath | None:
    """Add the files produced by ``write_fn`` to ``root``, unless ``write_id`` is already committed.

    Files are written to a staging directory, committed with a single rename and then moved into place.
    A retry finishes an interrupted move. The directory left under ``_deliveries``, which readers ignore,
    is the commit marker. Returns the marker if this call created it, otherwise None.
    """
    commit_marker = get_commit_marker_path(root, write_id)
    if commit_marker.exists():
        _move_files(commit_marker, root)
        return None
    staging_dir = root / f"_deliveries/draft-{uuid.uuid4().hex}"
    write_fn(str(staging_dir))
    staging_dir.rename(commit_marker)
    for partition_dir in _move_files(commit_marker, root):
        partition_dir.remove()
    return commit_marker


def get_commit_marker_path(root: SharedPath, write_id: str) -> SharedPath:
    return root / f"_deliveries/{write_id}"


def _move_files(source: SharedPath, target: SharedPath) -> list[SharedPath]:
    """Move data files into ``target`` and return the emptied partition directories of ``source``.

    Spark generates unique file names for each write, so they cannot collide.
    """
    partition_dirs = []
    for name in source.names():
        if "=" in name:
            partition_dirs.append(source / name)
            (target / name).make_folder()
            _move_files(source / name, target / name)
        elif not name.startswith("_"):
            (source / name).rename(target / name)
    return partition_dirs
