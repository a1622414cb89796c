"""Jobs and reports composed from the operators: mart build, checks, reports, run log."""
