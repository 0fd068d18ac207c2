-- The portfolio codes that a report covers, with their names.
SELECT portfolio_code, portfolio_name FROM portfolios WHERE $scope
