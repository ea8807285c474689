"""Fault injection that fails a job after it writes its data but before it commits."""

from contextlib import contextmanager

import pytest

from poolspeed.sources.shared_folder import Folder


@contextmanager
def stopped_before_commit(table: str, version: int):
    """Inject a failure just before ``table`` commits ``version`` and assert that the job raises."""
    original_publish = Folder.publish_text

    def publish_or_fail(folder, name, text):
        if folder.uri.endswith(f"/{table}") and name.endswith(f"{version:010d}.json"):
            raise InterruptedError("stopped on purpose")
        original_publish(folder, name, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish_text", publish_or_fail)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
