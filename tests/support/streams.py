"""Helpers for simulating a streaming query crash and restart."""

from pathlib import Path


def delete_last_commit(checkpoint_dir: Path):
    """Delete the latest checkpoint commit to simulate a crash after the last batch was written."""
    last_commit = max(
        (checkpoint_dir / "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_with_replay(start_query, checkpoint_dir: Path, replay: bool):
    start_query().awaitTermination()
    if replay:
        delete_last_commit(checkpoint_dir)
        start_query().awaitTermination()
