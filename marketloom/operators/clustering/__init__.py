"""Customer segmentation: four clustering algorithms, plus cluster evaluation and profiling."""
