SELECT severity, check_name, failures FROM check_results WHERE family = 'currency'
