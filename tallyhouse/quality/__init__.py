"""Data quality checks for staging data: rules, rule results, profiling and anomaly investigation."""
