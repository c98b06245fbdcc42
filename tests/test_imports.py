"""Every module imports without a running Spark session (no Column built at import)."""

from __future__ import annotations

import os
import pkgutil
import subprocess
import sys

import lotlens

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_modules_import_without_a_session():
    names = [m.name for m in pkgutil.walk_packages(lotlens.__path__, "lotlens.")]
    code = "import importlib\n" + "".join(f"importlib.import_module({n!r})\n" for n in names)
    done = subprocess.run([sys.executable, "-c", code], cwd=ROOT, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
