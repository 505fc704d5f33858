history_without_nan AS (SELECT if(isnan(COLUMNS(*)), NULL, COLUMNS(*)) FROM card_txns)
