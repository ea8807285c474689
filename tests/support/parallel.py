"""Run small Spark jobs concurrently, since each spends most of its time waiting."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor


def run_for_selected_tests(request, func: Callable[[str], object]) -> dict[str, Future]:
    """Return a future of ``func(name)`` for each selected test that uses the requesting fixture."""
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(4) as executor:
        return {name: executor.submit(func, name) for name in names}
