import pkgutil
import subprocess
import sys

import dispensary


def test_every_module_imports_without_a_spark_session():
    names = [m.name for m in pkgutil.walk_packages(dispensary.__path__, "dispensary.")]
    code = "import importlib\n" + "".join(f"importlib.import_module({n!r})\n" for n in names)
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr[-2000:]
