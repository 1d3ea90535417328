import os
import tempfile

from dispensary.sources.images import read_images


def test_only_small_images_are_loaded(spark):
    folder = tempfile.mkdtemp(prefix="images-")
    # made-up file contents for the test: a tiny PNG header, a text file and an oversized JPEG
    with open(os.path.join(folder, "a.PNG"), "wb") as fh:
        fh.write(b"\x89PNG\r\n\x1a\n" + b"\x00" * 10)
    with open(os.path.join(folder, "notes.txt"), "wb") as fh:
        fh.write(b"not an image")
    with open(os.path.join(folder, "big.jpg"), "wb") as fh:
        fh.write(b"\xff\xd8\xff" + b"\x00" * (5 * 1024 * 1024))
    rows = read_images(spark, folder).collect()
    assert [(r.file_name, r.mime, r.size_bytes) for r in rows] == [("a.PNG", "image/png", 18)]
