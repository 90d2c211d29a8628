"""A stand-in key-value client for tests: appends ``key<TAB>value`` lines to
a file of its own in a folder (made up for the test; no real store)."""

import os
import uuid


class FileClient:
    def __init__(self, folder):
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.tsv")
        self.f = open(self.path, "a")

    def put(self, key, value):
        self.f.write(f"{key}\t{value}\n")

    def close(self):
        self.f.close()
