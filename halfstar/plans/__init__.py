"""Multi-step batch jobs. Each writes its tables to an output folder and can resume after an interruption."""
