"""Marketing-mix data preparation and modelling on Spark."""

from mixprep.operators.matrix import FeedOrder, build_matrix
from mixprep.plans.matrices.export import build_matrix_files
from mixprep.settings import MatrixSettings

__all__ = ["FeedOrder", "MatrixSettings", "build_matrix", "build_matrix_files"]
