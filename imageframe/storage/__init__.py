"""Files and tables on shared storage that remain readable if a job is interrupted."""
