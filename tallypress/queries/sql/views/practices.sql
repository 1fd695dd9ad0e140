SELECT DISTINCT code FROM org_register WHERE prescribing_setting = 4
