"""Network architectures, checkpoint tables and the runnable models sent to executors."""
