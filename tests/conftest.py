from tests.support.fixtures import awkward_dir, data_dir, data_root, empty_dir, spark

__all__ = ["awkward_dir", "data_dir", "data_root", "empty_dir", "spark"]
