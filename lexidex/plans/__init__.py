"""Jobs over a data folder, restartable builds and reference SQL."""
