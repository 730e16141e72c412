"""DataFrame transformations shared by several jobs. None of them reads or writes files."""
