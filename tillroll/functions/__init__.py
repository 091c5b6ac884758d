"""Column expressions shared by the jobs. All use Spark built-ins, so no Python runs on executors."""
